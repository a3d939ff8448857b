-- Bulletins published at their event's earliest publication time.
SELECT d.*
FROM disruptions d
JOIN (SELECT event_id, min(event_publication_date) AS first_pub
      FROM disruptions GROUP BY event_id) f
  ON d.event_id = f.event_id AND d.event_publication_date = f.first_pub

-- Per event: earliest publication and latest update, ignoring NULLs.
SELECT event_id,
       min(event_publication_date) AS event_first_date,
       max(event_update_date) AS event_last_update_date
FROM disruptions
GROUP BY event_id

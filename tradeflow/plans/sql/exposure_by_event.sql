-- Per event: exposed shipments, distinct masters and declared value.
WITH spans AS (
  SELECT event_id,
         min(event_publication_date) AS event_first_date,
         max(event_update_date) AS event_last_update_date
  FROM disruptions
  GROUP BY event_id
),
shipments AS (
  SELECT DISTINCT actual_date_of_arrival, estimated_arrival_date, master_bill_of_lading_number,
         house_bill_of_lading_number, foreign_port_of_lading, place_of_receipt, port_of_unlading,
         product_keywords, estimated_shipment_value, total_weight, total_weight_unit, measurement,
         measurement_unit
  FROM imports
),
windows AS (
  SELECT s.event_id, s.event_first_date, s.event_last_update_date, sh.*
  FROM spans s, shipments sh
  WHERE s.event_last_update_date IS NOT NULL
    AND CAST(sh.estimated_arrival_date AS DATE)
        BETWEEN CAST(s.event_last_update_date AS DATE) - INTERVAL 1 DAY
            AND CAST(s.event_last_update_date AS DATE) + INTERVAL 1 DAY
)
SELECT event_id, count(*) AS shipments,
       count(DISTINCT master_bill_of_lading_number) AS masters,
       sum(CAST(estimated_shipment_value AS DOUBLE)) AS total_value
FROM windows
GROUP BY event_id

-- Per event and port: bills and delays in the two weeks before and after its first report.
WITH latest AS (
  SELECT DISTINCT * FROM (
    SELECT * FROM imports
    QUALIFY rank() OVER (
      PARTITION BY master_bill_of_lading_number, house_bill_of_lading_number
      ORDER BY run_date DESC NULLS LAST) = 1)
),
arrivals AS (
  SELECT port_of_unlading, actual_date_of_arrival AS a,
         actual_date_of_arrival - CAST(estimated_arrival_date AS DATE) AS delay,
         {'m': master_bill_of_lading_number, 'h': house_bill_of_lading_number} AS bill
  FROM latest
  WHERE master_bill_of_lading_number IS NOT NULL AND actual_date_of_arrival IS NOT NULL
),
events AS (
  SELECT event_id, CAST(min(event_publication_date) AS DATE) AS d FROM disruptions GROUP BY event_id
)
SELECT event_id, port_of_unlading,
       count(DISTINCT bill) FILTER (a < d) AS bills_before,
       count(DISTINCT bill) FILTER (a >= d) AS bills_after,
       avg(delay) FILTER (a < d) AS delay_before,
       avg(delay) FILTER (a >= d) AS delay_after
FROM events JOIN arrivals ON a BETWEEN d - 14 AND d + 13
GROUP BY event_id, port_of_unlading

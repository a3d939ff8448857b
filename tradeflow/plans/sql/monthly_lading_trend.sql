-- Distinct bills per lading port and arrival month among the latest filings.
WITH li AS (
  SELECT * FROM imports
  QUALIFY rank() OVER (
    PARTITION BY master_bill_of_lading_number, house_bill_of_lading_number
    ORDER BY run_date DESC NULLS LAST) = 1
)
SELECT foreign_port_of_lading, CAST(date_trunc('month', actual_date_of_arrival) AS DATE) AS arrival_month,
       count(DISTINCT (master_bill_of_lading_number, house_bill_of_lading_number)) AS shipments
FROM li
WHERE master_bill_of_lading_number IS NOT NULL
GROUP BY ALL

-- Masters, house bills and TEU per vessel and voyage among the latest filings.
WITH li AS (
  SELECT * FROM imports
  QUALIFY rank() OVER (
    PARTITION BY master_bill_of_lading_number, house_bill_of_lading_number
    ORDER BY run_date DESC NULLS LAST) = 1
)
SELECT vessel_name, voyage_number,
       count(DISTINCT master_bill_of_lading_number) AS masters,
       count(DISTINCT CASE WHEN master_bill_of_lading_number IS NOT NULL
                            AND house_bill_of_lading_number IS NOT NULL
                           THEN (master_bill_of_lading_number, house_bill_of_lading_number) END) AS houses,
       sum(CAST(teu AS DOUBLE)) AS total_teu
FROM li
GROUP BY vessel_name, voyage_number

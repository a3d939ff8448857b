-- Masters whose latest imports filings all lack a house number.
WITH li AS (
  SELECT * FROM imports
  QUALIFY rank() OVER (
    PARTITION BY master_bill_of_lading_number, house_bill_of_lading_number
    ORDER BY run_date DESC NULLS LAST) = 1
)
SELECT master_bill_of_lading_number
FROM li
GROUP BY master_bill_of_lading_number
HAVING count(house_bill_of_lading_number) = 0

-- Latest imports filings: rank 1 by run date per bill, NULLs ranked lowest.
SELECT *
FROM imports
QUALIFY rank() OVER (
  PARTITION BY master_bill_of_lading_number, house_bill_of_lading_number
  ORDER BY run_date DESC NULLS LAST) = 1

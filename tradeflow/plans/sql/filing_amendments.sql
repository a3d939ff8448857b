-- Per bill, filing date and column: values that differ from the filing date before.
WITH filings AS (
  SELECT * REPLACE (CAST(actual_date_of_arrival AS VARCHAR) AS actual_date_of_arrival)
  FROM imports
  WHERE master_bill_of_lading_number IS NOT NULL AND run_date IS NOT NULL
),
cells AS (
  FROM filings UNPIVOT INCLUDE NULLS (
    v FOR column_name IN (COLUMNS(* EXCLUDE (run_date, master_bill_of_lading_number, house_bill_of_lading_number))))
),
sets AS (
  SELECT master_bill_of_lading_number, house_bill_of_lading_number, run_date, column_name,
         list(v ORDER BY v ASC NULLS FIRST) AS vals
  FROM (SELECT DISTINCT * FROM cells)
  GROUP BY ALL
),
pairs AS (
  SELECT *, lag(run_date) OVER bill AS previous_run_date, lag(vals) OVER bill AS old_values
  FROM sets
  WINDOW bill AS (
    PARTITION BY master_bill_of_lading_number, house_bill_of_lading_number, column_name ORDER BY run_date)
)
SELECT master_bill_of_lading_number, house_bill_of_lading_number, run_date, previous_run_date,
       column_name, old_values, vals AS new_values
FROM pairs
WHERE previous_run_date IS NOT NULL AND old_values IS DISTINCT FROM vals

-- Per bill: filings, distinct run dates, first and last run date, tie at the last.
SELECT master_bill_of_lading_number, house_bill_of_lading_number,
       count(*) AS filings,
       count(DISTINCT run_date) AS run_dates,
       min(run_date) AS first_run_date,
       max(run_date) AS last_run_date,
       count(*) FILTER (WHERE run_date = max_run_date) > 1 AS latest_tied
FROM (
  SELECT *, max(run_date) OVER (
           PARTITION BY master_bill_of_lading_number, house_bill_of_lading_number) AS max_run_date
  FROM imports
)
GROUP BY master_bill_of_lading_number, house_bill_of_lading_number

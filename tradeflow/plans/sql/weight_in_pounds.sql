-- Total weight of each filing in pounds, every weight read as kilograms.
SELECT run_date, master_bill_of_lading_number, house_bill_of_lading_number, total_weight_unit,
       CAST(total_weight AS DOUBLE) / 0.45359237 AS weight_in_pounds
FROM imports

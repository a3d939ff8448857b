-- Both metrics of each filing.
SELECT run_date, master_bill_of_lading_number, house_bill_of_lading_number,
       CAST(estimated_shipment_value AS DOUBLE) / CAST(manifest_quantity AS DOUBLE) AS price_per_unit,
       CAST(total_weight AS DOUBLE) / 0.45359237 AS weight_in_pounds
FROM imports

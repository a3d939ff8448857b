-- Imports rows whose present numbers and dates all parse, converted to types.
SELECT run_date, actual_date_of_arrival, master_bill_of_lading_number, house_bill_of_lading_number,
       bill_of_lading_type, CAST(estimated_arrival_date AS DATE) AS estimated_arrival_date,
       CAST(estimated_shipment_value AS DOUBLE) AS estimated_shipment_value, place_of_receipt,
       product_keywords, foreign_port_of_destination, foreign_port_of_lading, port_of_destination,
       port_of_unlading, voyage_number, vessel_name, vessel_country,
       CAST(manifest_quantity AS DOUBLE) AS manifest_quantity, manifest_quantity_unit,
       CAST(teu AS DOUBLE) AS teu, CAST(total_weight AS DOUBLE) AS total_weight, total_weight_unit,
       measurement, measurement_unit
FROM imports
WHERE (estimated_arrival_date IS NULL
       OR (regexp_full_match(estimated_arrival_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
           AND TRY_CAST(estimated_arrival_date AS DATE) IS NOT NULL))
  AND (estimated_shipment_value IS NULL
       OR regexp_full_match(estimated_shipment_value, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'))
  AND (manifest_quantity IS NULL
       OR regexp_full_match(manifest_quantity, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'))
  AND (teu IS NULL OR regexp_full_match(teu, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'))
  AND (total_weight IS NULL
       OR regexp_full_match(total_weight, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'))

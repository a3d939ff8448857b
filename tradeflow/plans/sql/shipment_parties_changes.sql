-- Shipment-party rows added and removed between the states as of 2024-06-30
-- and as of 2024-12-31, as multiset differences.
WITH a AS (
WITH li AS (
  SELECT * FROM imports WHERE run_date <= DATE '2024-06-30'
  QUALIFY rank() OVER (
    PARTITION BY master_bill_of_lading_number, house_bill_of_lading_number
    ORDER BY run_date DESC NULLS LAST) = 1
),
lp AS (
  SELECT * FROM party WHERE run_date <= DATE '2024-06-30'
  QUALIFY rank() OVER (
    PARTITION BY master_bill_of_lading_number, house_bill_of_lading_number
    ORDER BY run_date DESC NULLS LAST) = 1
),
ti AS (
  SELECT actual_date_of_arrival, master_bill_of_lading_number, house_bill_of_lading_number,
         bill_of_lading_type, CAST(estimated_arrival_date AS DATE) AS estimated_arrival_date,
         CAST(estimated_shipment_value AS DOUBLE) AS estimated_shipment_value,
         place_of_receipt, product_keywords, foreign_port_of_destination, foreign_port_of_lading,
         port_of_destination, port_of_unlading, voyage_number, vessel_name, vessel_country,
         CAST(manifest_quantity AS DOUBLE) AS manifest_quantity, manifest_quantity_unit,
         CAST(teu AS DOUBLE) AS teu, CAST(total_weight AS DOUBLE) AS total_weight, total_weight_unit
  FROM li
),
cm AS (
  SELECT master_bill_of_lading_number FROM li
  WHERE master_bill_of_lading_number IS NOT NULL
  GROUP BY master_bill_of_lading_number
  HAVING count(house_bill_of_lading_number) = 0
),
a AS (
  SELECT ti.*, lp.shipper_name, lp.shipper_standardised_name, lp.shipper_address, lp.shipper_city,
         lp.shipper_state_province, lp.shipper_country, lp.shipper_zip_code, lp.consignee_name,
         lp.consignee_standardised_name, lp.consignee_address, lp.consignee_city,
         lp.consignee_state, lp.consignee_zip_code
  FROM ti JOIN lp
    ON ti.master_bill_of_lading_number = lp.master_bill_of_lading_number
   AND ti.house_bill_of_lading_number = lp.house_bill_of_lading_number
),
b AS (
  SELECT ti.*, lp.shipper_name, lp.shipper_standardised_name, lp.shipper_address, lp.shipper_city,
         lp.shipper_state_province, lp.shipper_country, lp.shipper_zip_code, lp.consignee_name,
         lp.consignee_standardised_name, lp.consignee_address, lp.consignee_city,
         lp.consignee_state, lp.consignee_zip_code
  FROM ti JOIN lp ON ti.master_bill_of_lading_number = lp.master_bill_of_lading_number
  WHERE ti.master_bill_of_lading_number IN (SELECT master_bill_of_lading_number FROM cm)
)
SELECT * FROM a
UNION
SELECT * FROM b
),
b AS (
WITH li AS (
  SELECT * FROM imports WHERE run_date <= DATE '2024-12-31'
  QUALIFY rank() OVER (
    PARTITION BY master_bill_of_lading_number, house_bill_of_lading_number
    ORDER BY run_date DESC NULLS LAST) = 1
),
lp AS (
  SELECT * FROM party WHERE run_date <= DATE '2024-12-31'
  QUALIFY rank() OVER (
    PARTITION BY master_bill_of_lading_number, house_bill_of_lading_number
    ORDER BY run_date DESC NULLS LAST) = 1
),
ti AS (
  SELECT actual_date_of_arrival, master_bill_of_lading_number, house_bill_of_lading_number,
         bill_of_lading_type, CAST(estimated_arrival_date AS DATE) AS estimated_arrival_date,
         CAST(estimated_shipment_value AS DOUBLE) AS estimated_shipment_value,
         place_of_receipt, product_keywords, foreign_port_of_destination, foreign_port_of_lading,
         port_of_destination, port_of_unlading, voyage_number, vessel_name, vessel_country,
         CAST(manifest_quantity AS DOUBLE) AS manifest_quantity, manifest_quantity_unit,
         CAST(teu AS DOUBLE) AS teu, CAST(total_weight AS DOUBLE) AS total_weight, total_weight_unit
  FROM li
),
cm AS (
  SELECT master_bill_of_lading_number FROM li
  WHERE master_bill_of_lading_number IS NOT NULL
  GROUP BY master_bill_of_lading_number
  HAVING count(house_bill_of_lading_number) = 0
),
a AS (
  SELECT ti.*, lp.shipper_name, lp.shipper_standardised_name, lp.shipper_address, lp.shipper_city,
         lp.shipper_state_province, lp.shipper_country, lp.shipper_zip_code, lp.consignee_name,
         lp.consignee_standardised_name, lp.consignee_address, lp.consignee_city,
         lp.consignee_state, lp.consignee_zip_code
  FROM ti JOIN lp
    ON ti.master_bill_of_lading_number = lp.master_bill_of_lading_number
   AND ti.house_bill_of_lading_number = lp.house_bill_of_lading_number
),
b AS (
  SELECT ti.*, lp.shipper_name, lp.shipper_standardised_name, lp.shipper_address, lp.shipper_city,
         lp.shipper_state_province, lp.shipper_country, lp.shipper_zip_code, lp.consignee_name,
         lp.consignee_standardised_name, lp.consignee_address, lp.consignee_city,
         lp.consignee_state, lp.consignee_zip_code
  FROM ti JOIN lp ON ti.master_bill_of_lading_number = lp.master_bill_of_lading_number
  WHERE ti.master_bill_of_lading_number IN (SELECT master_bill_of_lading_number FROM cm)
)
SELECT * FROM a
UNION
SELECT * FROM b
),
net AS (
  SELECT * EXCLUDE (side), sum(side) AS n FROM (
    SELECT *, -1 AS side FROM a UNION ALL SELECT *, 1 AS side FROM b)
  GROUP BY ALL
  HAVING sum(side) <> 0
)
SELECT * EXCLUDE (n, copy), CASE WHEN n > 0 THEN 'insert' ELSE 'delete' END AS change_type
FROM (SELECT *, UNNEST(range(CAST(abs(n) AS BIGINT))) AS copy FROM net)

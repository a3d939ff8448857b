-- Per consignee: the largest shipper's share of its declared value, and exposed bills.
WITH spans AS (
  SELECT event_id,
         min(event_publication_date) AS event_first_date,
         max(event_update_date) AS event_last_update_date
  FROM disruptions
  GROUP BY event_id
),
shipments AS (
  SELECT DISTINCT actual_date_of_arrival, estimated_arrival_date, master_bill_of_lading_number,
         house_bill_of_lading_number, foreign_port_of_lading, place_of_receipt, port_of_unlading,
         product_keywords, estimated_shipment_value, total_weight, total_weight_unit, measurement,
         measurement_unit
  FROM imports
),
windows AS (
  SELECT s.event_id, s.event_first_date, s.event_last_update_date, sh.*
  FROM spans s, shipments sh
  WHERE s.event_last_update_date IS NOT NULL
    AND CAST(sh.estimated_arrival_date AS DATE)
        BETWEEN CAST(s.event_last_update_date AS DATE) - INTERVAL 1 DAY
            AND CAST(s.event_last_update_date AS DATE) + INTERVAL 1 DAY
),
parties AS (
WITH li AS (
  SELECT * FROM imports
  QUALIFY rank() OVER (
    PARTITION BY master_bill_of_lading_number, house_bill_of_lading_number
    ORDER BY run_date DESC NULLS LAST) = 1
),
lp AS (
  SELECT * FROM party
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
known AS (
  SELECT *, {'m': master_bill_of_lading_number, 'h': house_bill_of_lading_number} AS bill
  FROM parties
  WHERE consignee_standardised_name IS NOT NULL AND shipper_standardised_name IS NOT NULL
),
shippers AS (
  SELECT consignee_standardised_name, shipper_standardised_name,
         round(sum(coalesce(estimated_shipment_value, 0)), 2) AS v
  FROM known
  GROUP BY ALL
),
ranked AS (
  SELECT *, sum(v) OVER (PARTITION BY consignee_standardised_name) AS total,
         count(*) OVER (PARTITION BY consignee_standardised_name) AS shippers
  FROM shippers
  QUALIFY row_number() OVER (PARTITION BY consignee_standardised_name ORDER BY v DESC, shipper_standardised_name) = 1
),
exposed AS (
  SELECT DISTINCT {'m': master_bill_of_lading_number, 'h': house_bill_of_lading_number} AS bill FROM windows
),
counts AS (
  SELECT consignee_standardised_name, count(DISTINCT bill) AS bills,
         count(DISTINCT bill) FILTER (bill IN (SELECT bill FROM exposed)) AS exposed_bills
  FROM known
  GROUP BY ALL
)
SELECT consignee_standardised_name, bills, shippers, shipper_standardised_name AS main_shipper,
       CASE WHEN total <> 0 THEN v / total END AS main_share, exposed_bills
FROM ranked JOIN counts USING (consignee_standardised_name)

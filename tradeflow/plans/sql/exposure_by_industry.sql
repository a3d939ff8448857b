-- Per affected industry of the first bulletins: exposed events, bills and rows.
WITH exposure AS (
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
firsts AS (
  SELECT d.* FROM disruptions d
  JOIN spans s ON d.event_id = s.event_id AND d.event_publication_date = s.event_first_date
)
SELECT b.event_id, b.event_publication_date, b.event_update_date, b.event_warroom_title,
       b.event_type, b.event_severity, b.event_description, b.event_summary,
       b.event_regions_potentially_affected AS regions_potentially_affected,
       b.event_industries_potentially_affected AS industries_potentially_affected,
       b.event_companies_potentially_affected AS companies_potentially_affected,
       b.event_external_links, b.event_related_links, b.event_region_coordinates,
       w.estimated_arrival_date, w.master_bill_of_lading_number, w.house_bill_of_lading_number,
       w.foreign_port_of_lading, w.place_of_receipt, w.port_of_unlading,
       w.product_keywords AS products_potentially_affected, w.estimated_shipment_value,
       w.total_weight, w.total_weight_unit, w.measurement, w.measurement_unit
FROM windows w JOIN firsts b ON w.event_id = b.event_id
),
named AS (
  SELECT UNNEST(regexp_split_to_array(industries_potentially_affected, '; |, ')) AS industry,
         event_id, master_bill_of_lading_number, house_bill_of_lading_number
  FROM exposure
)
SELECT industry, count(DISTINCT event_id) AS events,
       count(DISTINCT CASE WHEN master_bill_of_lading_number IS NOT NULL
                            AND house_bill_of_lading_number IS NOT NULL
                           THEN (master_bill_of_lading_number, house_bill_of_lading_number) END) AS bills,
       count(*) AS exposure_rows
FROM named
WHERE industry <> ''
GROUP BY industry

-- Per company listed in bulletins: exposed events and bills, and its catalog entries.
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
exposed AS (
  SELECT DISTINCT event_id, {'m': master_bill_of_lading_number, 'h': house_bill_of_lading_number} AS bill
  FROM windows
  WHERE master_bill_of_lading_number IS NOT NULL
),
names AS (
  SELECT event_id, unnest(string_split_regex(event_companies_potentially_affected, '[,;]')) AS name
  FROM disruptions
  UNION
  SELECT NULL, unnest([company_name, company_legal_name]) FROM suppliers
),
folded AS (
  SELECT DISTINCT event_id, name,
         regexp_replace(regexp_replace(trim(lower(name), ' ' || chr(9) || chr(10) || chr(13) || chr(160)), '[\s' || chr(160) || ']+', ' ', 'g'),
                        '(^|[, ]+)(corp|inc|ltd|llc)[.]?$', '') AS folded
  FROM names
),
listed AS (
  SELECT folded, count(DISTINCT event_id) AS events, count(DISTINCT bill) AS bills
  FROM (SELECT DISTINCT event_id, folded FROM folded WHERE event_id IS NOT NULL AND folded <> '') JOIN exposed USING (event_id)
  GROUP BY folded
),
companies AS (
  SELECT folded, list(DISTINCT company_id ORDER BY company_id) AS ids
  FROM suppliers JOIN folded ON name IN (company_name, company_legal_name) AND event_id IS NULL
  WHERE company_id IS NOT NULL
  GROUP BY folded
)
SELECT folded AS company_name, events, bills, coalesce(ids, []) AS catalog_company_ids
FROM listed LEFT JOIN companies USING (folded)

-- Per event, the five companies sharing the most tokens with its exposed shipments.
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
)
,
event_tokens AS (
  SELECT DISTINCT event_id, token FROM (
    SELECT event_id,
           UNNEST(list_transform(string_split(product_keywords, ' '),
                                 lambda x: lower(replace(x, ',', '')))) AS token
    FROM windows)
  WHERE token <> ''
),
company_tokens AS (
  SELECT DISTINCT company_id, token FROM (
    SELECT company_id, UNNEST(CASE WHEN product_headline IS NULL OR company_keywords IS NULL THEN NULL ELSE
         list_transform(
           string_split(
             replace(
               regexp_replace(product_headline || ' ' || company_keywords,
                              '[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*[^A-Za-z0-9\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}][\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*', '|', 'g'),
               ' ', '|'),
             '|'),
           lambda x: lower(regexp_replace(x, '[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g')))
       END) AS token
    FROM suppliers)
  WHERE company_id IS NOT NULL AND token <> ''
),
shared AS (
  SELECT e.event_id, c.company_id, count(*) AS shared_tokens
  FROM event_tokens e JOIN company_tokens c ON e.token = c.token
  GROUP BY e.event_id, c.company_id
)
SELECT event_id, company_id, shared_tokens, CAST(rnk AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id
                               ORDER BY shared_tokens DESC, company_id ASC) AS rnk
  FROM shared)
WHERE rnk <= 5

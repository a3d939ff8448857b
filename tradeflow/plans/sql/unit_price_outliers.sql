-- Latest filings whose unit price is far from the median of the same goods and unit.
WITH latest AS (
  SELECT DISTINCT * FROM (
    SELECT * FROM imports
    QUALIFY rank() OVER (
      PARTITION BY master_bill_of_lading_number, house_bill_of_lading_number
      ORDER BY run_date DESC NULLS LAST) = 1)
),
prices AS (
  SELECT *, CAST(estimated_shipment_value AS DOUBLE) / CAST(manifest_quantity AS DOUBLE) AS price_per_unit,
         ln(price_per_unit) AS price, lower(product_keywords) AS kind, lower(manifest_quantity_unit) AS unit
  FROM latest
  WHERE product_keywords IS NOT NULL AND manifest_quantity_unit IS NOT NULL
    AND CAST(estimated_shipment_value AS DOUBLE) > 0 AND CAST(manifest_quantity AS DOUBLE) > 0
),
usual AS (
  SELECT kind, unit, median(price) AS m FROM prices GROUP BY kind, unit HAVING count(*) >= 10
),
spread AS (
  SELECT kind, unit, m, median(abs(price - m)) AS d FROM prices JOIN usual USING (kind, unit) GROUP BY kind, unit, m
)
SELECT run_date, master_bill_of_lading_number, house_bill_of_lading_number, product_keywords,
       manifest_quantity_unit, price_per_unit, exp(m) AS median_price, 0.6745 * (price - m) / d AS score
FROM prices JOIN spread USING (kind, unit)
WHERE d >= 1e-9 AND abs(0.6745 * (price - m) / d) > 3.5

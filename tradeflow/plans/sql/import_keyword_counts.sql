-- Per non-empty import token: rows and distinct masters.
WITH k AS (
  SELECT run_date, master_bill_of_lading_number, house_bill_of_lading_number,
         UNNEST(CASE WHEN product_keywords IS NULL THEN [NULL::VARCHAR]
                     ELSE list_transform(string_split(product_keywords, ' '), lambda x: lower(replace(x, ',', ''))) END) AS product_keywords
  FROM imports
)
SELECT product_keywords, count(*) AS filings,
       count(DISTINCT master_bill_of_lading_number) AS masters
FROM k WHERE product_keywords <> ''
GROUP BY product_keywords

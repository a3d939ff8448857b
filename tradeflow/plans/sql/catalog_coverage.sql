-- Per set of goods words: filings, and products and companies whose words include them.
WITH goods AS (
  SELECT list_sort(list_distinct(list_transform(regexp_extract_all(product_keywords, '[A-Za-z0-9]+'), lambda w: lower(w)))) AS words,
         count(*) AS filings
  FROM imports
  WHERE product_keywords IS NOT NULL
  GROUP BY words
  HAVING len(words) > 0
),
products AS (
  SELECT DISTINCT product_url, company_id,
         list_transform(regexp_extract_all(product_headline || ' ' || company_keywords, '[A-Za-z0-9]+'), lambda w: lower(w)) AS offered
  FROM suppliers
  WHERE product_headline IS NOT NULL AND company_keywords IS NOT NULL
)
SELECT array_to_string(words, ' ') AS goods, filings,
       count(DISTINCT product_url) AS products, count(DISTINCT company_id) AS companies
FROM goods LEFT JOIN products ON list_has_all(offered, words)
GROUP BY words, filings

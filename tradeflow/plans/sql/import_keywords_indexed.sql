-- Import catalog rows numbered by their source filing's position.
WITH numbered AS (
  SELECT *, row_number() OVER (
           ORDER BY run_date NULLS FIRST, master_bill_of_lading_number NULLS FIRST,
                    house_bill_of_lading_number NULLS FIRST, product_keywords NULLS FIRST) - 1 AS idx
  FROM imports
)
SELECT run_date, master_bill_of_lading_number, house_bill_of_lading_number,
       UNNEST(CASE WHEN product_keywords IS NULL THEN [NULL::VARCHAR]
                   ELSE list_transform(string_split(product_keywords, ' '), lambda x: lower(replace(x, ',', ''))) END) AS product_keywords,
       idx AS index
FROM numbered

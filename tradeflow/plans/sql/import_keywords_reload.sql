-- One row per imports row and keyword token; NULL keywords give one NULL token.
SELECT run_date, master_bill_of_lading_number, house_bill_of_lading_number,
         UNNEST(CASE WHEN product_keywords IS NULL THEN [NULL::VARCHAR]
                     ELSE list_transform(string_split(product_keywords, ' '), lambda x: lower(replace(x, ',', ''))) END) AS product_keywords
  FROM imports

-- Supplier catalog rows numbered over exploded tokens; products without text
-- take one number and give no row.
WITH toks AS (
  SELECT *, CASE WHEN product_headline IS NULL OR company_keywords IS NULL THEN NULL ELSE
         list_transform(
           string_split(
             replace(
               regexp_replace(product_headline || ' ' || company_keywords,
                              '[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*[^A-Za-z0-9\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}][\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*', '|', 'g'),
               ' ', '|'),
             '|'),
           lambda x: lower(regexp_replace(x, '[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g')))
       END AS tokens
  FROM suppliers
),
numbered AS (
  SELECT *, coalesce(sum(CASE WHEN tokens IS NULL THEN 1 ELSE len(tokens) END) OVER (
           ORDER BY product_url NULLS FIRST, company_id NULLS FIRST,
                    product_headline NULLS FIRST, company_keywords NULLS FIRST
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS first_slot
  FROM toks
)
SELECT product_headline, product_description, product_url, company_id, company_name,
       company_legal_name, company_main_country, company_main_region, company_main_city,
       company_description, company_website, company_keywords, company_emails, company_phones,
       company_facebook, company_linkedin, company_twitter, company_instagram,
       company_number_of_employees,
       UNNEST(tokens) AS product_keywords,
       first_slot + generate_subscripts(tokens, 1) - 1 AS index
FROM numbered

-- Tokens present in both catalogs with each side's counts.
WITH ik AS (
  SELECT run_date, master_bill_of_lading_number, house_bill_of_lading_number,
         UNNEST(CASE WHEN product_keywords IS NULL THEN [NULL::VARCHAR]
                     ELSE list_transform(string_split(product_keywords, ' '), lambda x: lower(replace(x, ',', ''))) END) AS product_keywords
  FROM imports
),
sk AS (
  SELECT product_headline, product_description, product_url, company_id, company_name,
       company_legal_name, company_main_country, company_main_region, company_main_city,
       company_description, company_website, company_keywords, company_emails, company_phones,
       company_facebook, company_linkedin, company_twitter, company_instagram,
       company_number_of_employees,
         UNNEST(CASE WHEN product_headline IS NULL OR company_keywords IS NULL THEN NULL ELSE
         list_transform(
           string_split(
             replace(
               regexp_replace(product_headline || ' ' || company_keywords,
                              '[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*[^A-Za-z0-9\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}][\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*', '|', 'g'),
               ' ', '|'),
             '|'),
           lambda x: lower(regexp_replace(x, '[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g')))
       END) AS product_keywords
  FROM suppliers
),
ic AS (
  SELECT product_keywords, count(*) AS filings FROM ik
  WHERE product_keywords <> '' GROUP BY product_keywords
),
sc AS (
  SELECT product_keywords, count(*) AS products, count(DISTINCT company_id) AS companies
  FROM sk WHERE product_keywords <> '' GROUP BY product_keywords
)
SELECT ic.product_keywords, ic.filings, sc.products, sc.companies
FROM ic JOIN sc ON ic.product_keywords = sc.product_keywords

-- Products whose token set holds both words of 'Steel Pipe'.
WITH toks AS (
  SELECT product_url, company_id, company_name, CASE WHEN product_headline IS NULL OR company_keywords IS NULL THEN NULL ELSE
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
)
SELECT DISTINCT product_url, company_id, company_name
FROM toks
WHERE list_contains(tokens, 'steel') AND list_contains(tokens, 'pipe')

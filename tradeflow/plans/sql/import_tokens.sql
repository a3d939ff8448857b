-- Space tokens of each filing's product keywords: commas deleted, lower-cased.
SELECT run_date, master_bill_of_lading_number, house_bill_of_lading_number,
       list_transform(string_split(product_keywords, ' '), lambda x: lower(replace(x, ',', ''))) AS tokens
FROM imports

-- The 19 supplier catalog columns in snake case.
SELECT product_headline, product_description, product_url, company_id, company_name,
       company_legal_name, company_main_country, company_main_region, company_main_city,
       company_description, company_website, company_keywords, company_emails, company_phones,
       company_facebook, company_linkedin, company_twitter, company_instagram,
       company_number_of_employees
FROM suppliers

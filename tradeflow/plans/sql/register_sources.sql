-- Each raw source with its number of columns and rows.
SELECT 'imports' AS source_name, CAST((SELECT count(*) FROM (DESCRIBE imports)) AS INTEGER) AS column_count,
       (SELECT count(*) FROM imports) AS row_count
UNION ALL
SELECT 'party', CAST((SELECT count(*) FROM (DESCRIBE party)) AS INTEGER), (SELECT count(*) FROM party)
UNION ALL
SELECT 'disruptions', CAST((SELECT count(*) FROM (DESCRIBE disruptions)) AS INTEGER),
       (SELECT count(*) FROM disruptions)
UNION ALL
SELECT 'suppliers', CAST((SELECT count(*) FROM (DESCRIBE suppliers)) AS INTEGER),
       (SELECT count(*) FROM suppliers)
UNION ALL
SELECT 'messages', CAST((SELECT count(*) FROM (DESCRIBE messages)) AS INTEGER),
       (SELECT count(*) FROM messages)

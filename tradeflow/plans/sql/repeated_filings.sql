-- Imports rows that occur more than once, with their number of copies.
SELECT *, count(*) AS copies
FROM imports
GROUP BY ALL
HAVING count(*) > 1

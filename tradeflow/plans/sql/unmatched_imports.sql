-- Latest imports rows found in neither the house matches nor the master-only matches.
WITH li AS (
  SELECT * FROM imports
  QUALIFY rank() OVER (
    PARTITION BY master_bill_of_lading_number, house_bill_of_lading_number
    ORDER BY run_date DESC NULLS LAST) = 1
),
lp AS (
  SELECT * FROM party
  QUALIFY rank() OVER (
    PARTITION BY master_bill_of_lading_number, house_bill_of_lading_number
    ORDER BY run_date DESC NULLS LAST) = 1
),
cm AS (
  SELECT master_bill_of_lading_number FROM li
  WHERE master_bill_of_lading_number IS NOT NULL
  GROUP BY master_bill_of_lading_number
  HAVING count(house_bill_of_lading_number) = 0
)
SELECT li.* FROM li
WHERE NOT EXISTS (
        SELECT 1 FROM lp
        WHERE lp.master_bill_of_lading_number = li.master_bill_of_lading_number
          AND lp.house_bill_of_lading_number = li.house_bill_of_lading_number)
  AND NOT (
        li.master_bill_of_lading_number IN (SELECT master_bill_of_lading_number FROM cm)
        AND EXISTS (SELECT 1 FROM lp
                    WHERE lp.master_bill_of_lading_number = li.master_bill_of_lading_number))
  OR li.master_bill_of_lading_number IS NULL

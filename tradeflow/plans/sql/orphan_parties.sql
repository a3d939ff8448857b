-- Party rows whose master is NULL or appears in no imports row.
SELECT p.* FROM party p
WHERE p.master_bill_of_lading_number IS NULL
   OR p.master_bill_of_lading_number NOT IN (
        SELECT master_bill_of_lading_number FROM imports
        WHERE master_bill_of_lading_number IS NOT NULL)

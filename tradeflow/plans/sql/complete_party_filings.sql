-- Party rows with a value in every column.
SELECT * FROM party
WHERE run_date IS NOT NULL AND master_bill_of_lading_number IS NOT NULL
  AND house_bill_of_lading_number IS NOT NULL AND shipper_name IS NOT NULL
  AND shipper_standardised_name IS NOT NULL AND shipper_address IS NOT NULL
  AND shipper_city IS NOT NULL AND shipper_state_province IS NOT NULL
  AND shipper_country IS NOT NULL AND shipper_zip_code IS NOT NULL
  AND consignee_name IS NOT NULL AND consignee_standardised_name IS NOT NULL
  AND consignee_address IS NOT NULL AND consignee_city IS NOT NULL
  AND consignee_state IS NOT NULL AND consignee_zip_code IS NOT NULL

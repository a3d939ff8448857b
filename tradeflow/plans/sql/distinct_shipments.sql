-- Distinct shipments over the 13 exposure columns.
SELECT DISTINCT actual_date_of_arrival, estimated_arrival_date, master_bill_of_lading_number,
         house_bill_of_lading_number, foreign_port_of_lading, place_of_receipt, port_of_unlading,
         product_keywords, estimated_shipment_value, total_weight, total_weight_unit, measurement,
         measurement_unit
FROM imports

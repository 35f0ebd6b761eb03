SELECT tran_date, inv_date, tracking_number, sku, uom_norm, uom_quantity, weight, height, length, width
FROM filled_shipments
WHERE sku = 'HW-1000000'

SELECT DISTINCT ON (tracking_number, sku, uom_norm)
    tracking_number, sku, @uom(uom_code) AS uom_norm, uom_code, uom_quantity, tran_date, inv_date,
    weight, height, length, width, base_unit, supplier_weight, supplier_height, supplier_length, supplier_width
FROM shipment_weights_extract
WHERE tran_date IS NOT NULL AND sku IS NOT NULL AND uom_code IS NOT NULL
ORDER BY inv_date DESC, tran_date DESC, weight DESC, height DESC, length DESC, width DESC,
    uom_code, uom_quantity, base_unit DESC,
    supplier_weight DESC, supplier_height DESC, supplier_length DESC, supplier_width DESC

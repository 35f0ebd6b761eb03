-- The archive in the layout of the weights extract, without supplier figures.
SELECT *, NULL::BOOLEAN AS base_unit,
    0 AS supplier_weight, 0 AS supplier_height, 0 AS supplier_length, 0 AS supplier_width
FROM shipment_archive
WHERE tracking_number IS NOT NULL AND inv_date IS NOT NULL

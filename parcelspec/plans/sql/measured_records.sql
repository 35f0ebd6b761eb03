SELECT * REPLACE (
    list_sort([height, length, width])[3] AS height,
    list_sort([height, length, width])[2] AS length,
    list_sort([height, length, width])[1] AS width)
FROM shipment_archive
WHERE sku IS NOT NULL AND uom_code IS NOT NULL AND weight > 0 AND height > 0 AND length > 0 AND width > 0

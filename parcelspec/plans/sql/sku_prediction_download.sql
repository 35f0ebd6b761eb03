SELECT sku, uom_code, uom_norm, uom_quantity,
    weight AS final_weight, height AS final_height, length AS final_length, width AS final_width
FROM sku_predictions
WHERE sku = 'HW-1000000' AND uom_norm = 'EA'

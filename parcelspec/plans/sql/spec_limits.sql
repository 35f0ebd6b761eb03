SELECT sku, uom_code, 'weight' AS measure, weight AS predicted, supplier_weight AS lower_limit,
    max_weight AS upper_limit, fail_weight IS NOT NULL AS alert
FROM sku_predictions
UNION ALL
SELECT sku, uom_code, 'height', height, supplier_height, max_height, fail_height IS NOT NULL FROM sku_predictions
UNION ALL
SELECT sku, uom_code, 'length', length, supplier_length, max_length, fail_length IS NOT NULL FROM sku_predictions
UNION ALL
SELECT sku, uom_code, 'width', width, supplier_width, max_width, fail_width IS NOT NULL FROM sku_predictions

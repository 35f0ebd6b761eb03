SELECT sku, uom_code, uom_quantity, weight, height, length, width FROM sku_predictions WHERE base_unit

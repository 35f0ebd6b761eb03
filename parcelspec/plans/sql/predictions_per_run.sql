SELECT DISTINCT ON (sku, uom_code, run_date) sku, uom_code, run_date, weight, height, length, width
FROM prediction_log
ORDER BY weight DESC, height DESC, length DESC, width DESC

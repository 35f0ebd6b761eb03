SELECT run_date, sku, uom_code, uom_quantity, weight, height, length, width FROM prediction_log
UNION ALL
SELECT @run_date(), *
FROM base_unit_predictions
ANTI JOIN (SELECT * FROM prediction_log WHERE run_date = @run_date()) USING (sku, uom_code)

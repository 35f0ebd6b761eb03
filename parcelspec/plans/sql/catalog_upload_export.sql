SELECT *,
    (ntile((SELECT (count(*) + 4999) // 5000 FROM base_unit_predictions)) OVER (ORDER BY sku, uom_code))::INT AS piece
FROM base_unit_predictions

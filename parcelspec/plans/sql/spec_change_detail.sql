SELECT run_date, weekofyear(run_date)::INT AS iso_week, sku, uom_code,
    weight AS final_weight, height AS final_height, length AS final_length, width AS final_width,
    published_weight, published_height, published_length, published_width
FROM prediction_log
WHERE published_width IS NOT NULL
    AND run_date IN (DATE '2024-12-30', DATE '2025-03-03', DATE '2025-06-09') AND iso_week IN (1, 24)

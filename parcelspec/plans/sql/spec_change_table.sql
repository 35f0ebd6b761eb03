WITH compared AS (
    SELECT *, published_height + published_length + published_width AS published_dims,
        weight - published_weight AS more_weight, height + length + width - published_dims AS more_dims
    FROM prediction_log
    WHERE published_width IS NOT NULL
)
SELECT run_date, weekofyear(run_date)::INT AS iso_week, sku, uom_code,
    @quotient(more_weight, published_weight, 2) AS weight_change,
    @quotient(more_dims, published_dims, 2) AS dims_change,
    CASE sign(weight_change) WHEN 1 THEN 'Subió Peso' WHEN -1 THEN 'Bajó Peso'
        ELSE 'Sin Cambio' END AS weight_status,
    CASE sign(dims_change) WHEN 1 THEN 'Subió Dimensiones' WHEN -1 THEN 'Bajó Dimensiones'
        ELSE 'Sin Cambio' END AS dims_status
FROM compared

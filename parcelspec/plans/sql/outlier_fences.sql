WITH fenced AS (
    SELECT sku, uom_code, measure, value,
        quantile_cont(value::DECIMAL(24, 6), 0.25) OVER unit AS q1,
        quantile_cont(value::DECIMAL(24, 6), 0.5) OVER unit AS q2,
        quantile_cont(value::DECIMAL(24, 6), 0.75) OVER unit AS q3,
        q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
    FROM measured_records UNPIVOT (value FOR measure IN (weight, height, length, width))
    WINDOW unit AS (PARTITION BY sku, uom_code, measure)
)
SELECT sku, uom_code, measure, count(*) AS shipments, q1::DOUBLE AS q1, q2::DOUBLE AS q2, q3::DOUBLE AS q3,
    low::DOUBLE AS low_fence, high::DOUBLE AS high_fence, count(*) FILTER (value < low OR value > high) AS outliers
FROM fenced
GROUP BY ALL

WITH measured AS (
    SELECT tracking_number, sku, uom_norm, measure, uom_code, inv_date, value::DECIMAL(24, 6) AS value
    FROM filled_shipments UNPIVOT (value FOR measure IN (weight, height, length, width))
), fenced AS (
    SELECT *, quantile_cont(value, 0.25) OVER unit AS q1, quantile_cont(value, 0.75) OVER unit AS q3,
        value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1) AS outlier
    FROM measured WINDOW unit AS (PARTITION BY sku, uom_norm, measure)
)
SELECT tracking_number, sku, uom_norm, measure, uom_code, inv_date, value::DECIMAL(18, 2) AS original,
    (quantile_cont(if(outlier, NULL, value), 0.5) OVER (PARTITION BY sku, uom_norm, measure))::DOUBLE AS replacement
FROM fenced
QUALIFY outlier

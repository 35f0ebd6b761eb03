WITH binned AS (
    SELECT sku, uom_norm, measure, (ceil(value * 10 - 0.5) * 0.1)::DECIMAL(18, 1) AS bin_center
    FROM filled_shipments UNPIVOT (value FOR measure IN (weight, height, length, width))
)
SELECT sku, uom_norm, measure, bin_center, count(*) AS shipments
FROM binned
GROUP BY sku, measure, bin_center, ROLLUP (uom_norm)

WITH units AS (
    SELECT sku, uom_code, count(*) AS line_count
    FROM shipping_lines WHERE sku IS NOT NULL AND uom_code IS NOT NULL GROUP BY ALL
), versions AS (
    SELECT DISTINCT units.*, spec.sku IS NOT NULL AS matched, base_unit,
        supplier_weight, supplier_height, supplier_length, supplier_width
    FROM units LEFT JOIN typed_specs AS spec
        ON @folded(spec.sku) = @folded(units.sku) AND @folded(spec.uom_code) = @folded(units.uom_code)
)
SELECT sku, uom_code, line_count, count(*) FILTER (matched) AS spec_versions,
    CASE WHEN spec_versions = 0 THEN 'missing' WHEN spec_versions > 1 THEN 'conflicting'
         WHEN coalesce(max(supplier_weight), 0) = 0 THEN 'no_weight' END AS problem
FROM versions
GROUP BY sku, uom_code, line_count
HAVING problem IS NOT NULL

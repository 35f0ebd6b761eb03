WITH versions AS (
    SELECT sku, uom_code, uom_quantity, base_unit AS stated,
        max(supplier_weight) AS supplier_weight,
        max(supplier_height) AS supplier_height,
        max(supplier_length) AS supplier_length,
        max(supplier_width) AS supplier_width
    FROM filled_shipments GROUP BY ALL
)
SELECT DISTINCT ON (sku, uom_code) sku, uom_code, uom_quantity, coalesce(stated, true) AS base_unit,
    supplier_weight, supplier_height, supplier_length, supplier_width
FROM versions
ORDER BY stated DESC, uom_quantity

WITH gapped AS (
    SELECT * REPLACE (
        nullif(weight, 0) AS weight,
        nullif(height, 0) AS height,
        nullif(length, 0) AS length,
        nullif(width, 0) AS width)
    FROM newest_invoices
), modes AS (
    SELECT DISTINCT ON (sku, uom_norm) sku, uom_norm, weight AS usual
    FROM gapped WHERE weight IS NOT NULL
    GROUP BY sku, uom_norm, weight
    ORDER BY count(*) DESC, weight
), usable AS (
    SELECT gapped.* REPLACE (
        coalesce(weight, usual) AS weight,
        coalesce(height, 0) AS height,
        coalesce(supplier_weight, 0) AS supplier_weight,
        coalesce(supplier_height, 0) AS supplier_height,
        coalesce(supplier_length, 0) AS supplier_length,
        coalesce(supplier_width, 0) AS supplier_width)
    FROM gapped LEFT JOIN modes USING (sku, uom_norm)
    WHERE coalesce(weight, usual) IS NOT NULL AND length IS NOT NULL AND width IS NOT NULL
)
SELECT * REPLACE (
    list_sort([height, length, width])[3] AS height,
    list_sort([height, length, width])[2] AS length,
    list_sort([height, length, width])[1] AS width,
    list_sort([supplier_height, supplier_length, supplier_width])[3] AS supplier_height,
    list_sort([supplier_height, supplier_length, supplier_width])[2] AS supplier_length,
    list_sort([supplier_height, supplier_length, supplier_width])[1] AS supplier_width)
FROM usable

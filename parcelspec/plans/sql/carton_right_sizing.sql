WITH cartons AS (
    SELECT sides, sides[1]::DECIMAL(30, 2) * sides[2] * sides[3] AS volume
    FROM (
        SELECT list_reverse_sort([height, length, width]) AS sides
        FROM box_dimensions WHERE height > 0 AND length > 0 AND width > 0
    )
    GROUP BY sides
    QUALIFY 100 * count(*) >= sum(count(*)) OVER ()
), units AS (
    SELECT sku, uom_code, shipments, height::DECIMAL(30, 2) * length * width AS shipped_volume,
        list_reverse_sort([supplier_height, supplier_length, supplier_width]) AS product,
        least(height, length, width, supplier_height, supplier_length, supplier_width) > 0 AS sized
    FROM modal_boxes JOIN supplier_specs USING (sku, uom_code)
)
SELECT sku, uom_code, shipments, sides[1] AS carton_height, sides[2] AS carton_length, sides[3] AS carton_width,
    CASE WHEN NOT sized THEN 'no_size' WHEN sides IS NULL THEN 'no_fit'
        WHEN volume < shipped_volume THEN 'downsize' ELSE 'keep' END AS status,
    if(status = 'downsize', shipments * (shipped_volume - volume), 0)::DOUBLE AS saved_volume
FROM units
LEFT JOIN cartons ON sized AND sides[1] >= product[1] AND sides[2] >= product[2] AND sides[3] >= product[3]
QUALIFY row_number() OVER (PARTITION BY sku, uom_code ORDER BY volume, sides) = 1

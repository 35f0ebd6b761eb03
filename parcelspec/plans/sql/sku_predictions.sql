WITH figures AS (
    SELECT sku, uom_code, @uom(uom_code) AS uom_norm, uom_quantity, base_unit, weight, height, length, width,
        if(base_unit, supplier_weight, NULL) AS supplier_weight,
        if(base_unit, supplier_height, NULL) AS supplier_height,
        if(base_unit, supplier_length, NULL) AS supplier_length,
        if(base_unit, supplier_width, NULL) AS supplier_width
    FROM modal_boxes JOIN supplier_specs USING (sku, uom_code)
)
SELECT *,
    supplier_weight + if(supplier_weight < 1, 0.31, 3) AS max_weight,
    supplier_height + if(supplier_weight < 1, 3, 5) AS max_height,
    supplier_length + if(supplier_weight < 1, 3, 5) AS max_length,
    supplier_width + if(supplier_weight < 1, 3, 5) AS max_width,
    if(supplier_weight <> 0 AND weight NOT BETWEEN supplier_weight AND max_weight, 1, NULL) AS fail_weight,
    if(supplier_weight <> 0 AND height NOT BETWEEN supplier_height AND max_height, 1, NULL) AS fail_height,
    if(supplier_weight <> 0 AND length NOT BETWEEN supplier_length AND max_length, 1, NULL) AS fail_length,
    if(supplier_weight <> 0 AND width NOT BETWEEN supplier_width AND max_width, 1, NULL) AS fail_width
FROM figures

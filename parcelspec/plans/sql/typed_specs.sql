SELECT sku, uom_code, @number(uom_quantity) AS uom_quantity,
    CASE lower(base_unit) WHEN 'true' THEN true WHEN 'false' THEN false END AS base_unit,
    @number(supplier_weight) AS supplier_weight,
    @number(supplier_height) AS supplier_height,
    @number(supplier_length) AS supplier_length,
    @number(supplier_width) AS supplier_width,
    @number(published_weight) AS published_weight,
    @number(published_height) AS published_height,
    @number(published_length) AS published_length,
    @number(published_width) AS published_width
FROM sku_specs

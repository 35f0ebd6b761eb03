WITH per_row AS (
    SELECT sku, uom_norm, coalesce(base_unit, false) AS base, weight, height + length + width AS sum_dims,
        if(base, supplier_weight, NULL) AS min_weight,
        min_weight + if(supplier_weight < 1, 0.31, 3) AS max_weight,
        if(base, supplier_height + supplier_length + supplier_width, NULL) AS min_dims,
        min_dims + if(supplier_weight < 1, 9, 15) AS max_dims
    FROM exact_cleaned_shipments
), middle AS (
    SELECT sku, uom_norm, base AS base_unit,
        quantile_cont(weight::DECIMAL(24, 6), 0.5) AS weight,
        quantile_cont(min_weight::DECIMAL(24, 6), 0.5) AS min_weight,
        quantile_cont(max_weight::DECIMAL(24, 6), 0.5) AS max_weight,
        quantile_cont(sum_dims::DECIMAL(24, 6), 0.5) AS sum_dims,
        quantile_cont(min_dims::DECIMAL(24, 6), 0.5) AS min_dims,
        quantile_cont(max_dims::DECIMAL(24, 6), 0.5) AS max_dims
    FROM per_row GROUP BY ALL
), rounded AS (
    SELECT sku, uom_norm, base_unit,
        @quotient(weight, 1, 2) AS weight,
        @quotient(min_weight, 1, 2) AS min_weight,
        @quotient(max_weight, 1, 2) AS max_weight,
        @quotient(sum_dims, 1, 2) AS sum_dims,
        @quotient(min_dims, 1, 2) AS min_dims,
        @quotient(max_dims, 1, 2) AS max_dims
    FROM middle
)
SELECT *,
    CASE WHEN NOT base_unit THEN 'No EJD Dims' WHEN weight > max_weight THEN 'Overweight'
         WHEN weight < min_weight THEN 'Underweight' ELSE 'Within range' END AS weight_flag,
    CASE WHEN NOT base_unit THEN 'No EJD Dims' WHEN sum_dims > max_dims THEN 'Over'
         WHEN sum_dims < min_dims THEN 'Under' ELSE 'Within range' END AS dim_flag
FROM rounded

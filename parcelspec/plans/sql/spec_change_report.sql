WITH pairs AS (
    SELECT @run_date() AS run_date, weekofyear(run_date)::INT AS iso_week, prediction.*,
        @number(published_weight) AS published_weight,
        @number(published_height) AS published_height,
        @number(published_length) AS published_length,
        @number(published_width) AS published_width
    FROM base_unit_predictions AS prediction JOIN sku_specs AS spec USING (sku, uom_code)
    WHERE spec.published_width IS NOT NULL
), compared AS (
    SELECT *, height + length + width AS sum_dims,
        published_height + published_length + published_width AS published_sum_dims,
        weight - published_weight AS more_weight, sum_dims - published_sum_dims AS more_dims
    FROM pairs
)
SELECT * EXCLUDE (more_weight, more_dims),
    @quotient(more_weight, published_weight, 2) AS weight_change,
    @quotient(more_dims, published_sum_dims, 2) AS dims_change
FROM compared

SELECT * RENAME (weight AS median_weight, sum_dims AS median_sum_dims)
FROM compliance_report
WHERE weight_flag IN ('Underweight', 'Overweight') AND dim_flag IN ('Under', 'Over')

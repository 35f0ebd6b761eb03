WITH shown AS (
    SELECT 'history' AS table_name, sku, uom_norm AS unit, inv_date AS day, weight AS amount,
        concat_ws(' ', *COLUMNS(*)) AS cells
    FROM sku_history_download
    UNION ALL SELECT 'compliance', sku, uom_norm, NULL, median_weight, concat_ws(' ', *COLUMNS(*)) FROM compliance_table
    UNION ALL SELECT 'changes', sku, uom_code, run_date, weight_change, concat_ws(' ', *COLUMNS(*)) FROM spec_change_table
    UNION ALL SELECT 'savings', sku, uom_code, inv_date, cost, concat_ws(' ', *COLUMNS(*)) FROM cost_under_estimate
)
SELECT table_name, row_number() OVER (PARTITION BY table_name ORDER BY amount DESC, sku, unit, day) AS row_no,
    (row_no + 9) // 10 AS page, sku, unit, day, amount::DECIMAL(18, 2) AS amount
FROM shown
WHERE amount BETWEEN 0 AND 10 AND contains(lower(cells), 'hw-') AND contains(lower(cells), 'ea')

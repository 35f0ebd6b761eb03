SELECT *, count(*) AS row_count
FROM (
    SELECT 'sku' AS filter_name, NULL AS parent, sku AS choice FROM shipment_history
    UNION ALL SELECT 'uom', sku, uom_norm FROM shipment_history
    UNION ALL SELECT 'weight_flag', NULL, weight_flag FROM compliance_report
    UNION ALL SELECT 'dim_flag', NULL, dim_flag FROM compliance_report
    UNION ALL SELECT 'change_date', NULL, run_date::VARCHAR FROM spec_change_table
    UNION ALL SELECT 'change_week', NULL, iso_week::VARCHAR FROM spec_change_table
    UNION ALL SELECT 'cost_date', NULL, inv_date::VARCHAR FROM cost_log
    UNION ALL SELECT 'cost_week', NULL, weekofyear(inv_date)::VARCHAR FROM cost_log
)
GROUP BY ALL

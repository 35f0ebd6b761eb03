SELECT CASE WHEN grouping(run_date) = 0 THEN 'date' WHEN grouping(iso_week) = 0 THEN 'week' ELSE 'all' END AS scope,
    run_date, iso_week, count(DISTINCT sku) AS sku_count,
    count(*) FILTER (weight_change > 0) AS weight_up, count(*) FILTER (weight_change < 0) AS weight_down,
    count(*) FILTER (dims_change > 0) AS dims_up, count(*) FILTER (dims_change < 0) AS dims_down
FROM spec_change_table
GROUP BY GROUPING SETS ((), (run_date), (iso_week))

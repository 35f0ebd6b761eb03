SELECT * REPLACE (
    replace(format('${:,.2f}', total_cost), '$-', '-$') AS total_cost,
    replace(format('${:,.2f}', total_estimated), '$-', '-$') AS total_estimated,
    deviation_pct || '%' AS deviation_pct)
FROM cost_kpis

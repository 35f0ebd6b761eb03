WITH summed AS (
    SELECT CASE WHEN grouping(inv_date) = 0 THEN 'date' WHEN grouping(iso_week) = 0 THEN 'week' ELSE 'all' END AS scope,
        inv_date, iso_week,
        count(*) FILTER (cost > estimated_cost) AS over_count, count(*) FILTER (cost < estimated_cost) AS under_count,
        coalesce(sum(cost), 0) AS total_cost, coalesce(sum(estimated_cost), 0) AS total_estimated,
        100 * (total_cost - total_estimated) AS hundredfold
    FROM (SELECT *, weekofyear(inv_date)::INT AS iso_week FROM cost_log)
    GROUP BY GROUPING SETS ((), (inv_date), (iso_week))
)
SELECT * EXCLUDE (hundredfold), @quotient(hundredfold, total_estimated, 2) AS deviation_pct FROM summed

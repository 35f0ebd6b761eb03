WITH counted AS (
    SELECT 'weight' AS flag_kind, weight_flag AS flag, count(*) AS row_count FROM compliance_metrics GROUP BY ALL
    UNION ALL SELECT 'dims', dim_flag, count(*) FROM compliance_metrics GROUP BY ALL
), compared AS (
    SELECT *, 100 * row_count AS hundredfold, (SELECT count(*) FROM compliance_metrics) AS all_rows FROM counted
)
SELECT flag_kind, flag, row_count, hundredfold / all_rows AS share_pct,
    row_count || ' ('
        || regexp_replace((@quotient(hundredfold, all_rows, 1))::DECIMAL(4, 1)::VARCHAR, '\.0$', '') || '%)' AS label
FROM compared

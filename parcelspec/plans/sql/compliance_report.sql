WITH sold AS (
    SELECT sku, uom_norm,
        coalesce(sum(total_sales) FILTER (year_month = '2025-03'), 0) AS sales_2025_03,
        coalesce(sum(total_sales) FILTER (year_month = '2025-04'), 0) AS sales_2025_04,
        coalesce(sum(total_sales) FILTER (year_month = '2025-05'), 0) AS sales_2025_05,
        coalesce(sum(total_sales) FILTER (year_month = '2025-06'), 0) AS sales_2025_06
    FROM monthly_sales GROUP BY ALL
)
SELECT * EXCLUDE (months_sold)
FROM compliance_metrics LEFT JOIN sold USING (sku, uom_norm) LEFT JOIN sales_trend USING (sku, uom_norm)

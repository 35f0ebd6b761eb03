WITH series AS (
    SELECT unit.sku, unit.uom_norm, calendar.year_month
    FROM (SELECT sku, uom_norm, min(year_month) AS first_month FROM monthly_sales GROUP BY ALL) AS unit
    JOIN (SELECT DISTINCT year_month FROM monthly_sales) AS calendar ON year_month >= first_month
), carried AS (
    SELECT series.*, total_sales, last_value(total_sales IGNORE NULLS) OVER by_month AS value
    FROM series LEFT JOIN monthly_sales USING (sku, uom_norm, year_month)
    WINDOW by_month AS (PARTITION BY sku, uom_norm ORDER BY year_month)
), changed AS (
    SELECT *, (value - lag(value) OVER by_month) / lag(value) OVER by_month AS change
    FROM carried WINDOW by_month AS (PARTITION BY sku, uom_norm ORDER BY year_month)
), averaged AS (
    SELECT sku, uom_norm, count(total_sales)::INT AS months_sold,
        round(coalesce(avg(change), 0) * 1e9)::HUGEINT AS billionths
    FROM changed GROUP BY ALL
)
SELECT sku, uom_norm, months_sold, @quotient(billionths, 1000000000, 2) AS trend FROM averaged

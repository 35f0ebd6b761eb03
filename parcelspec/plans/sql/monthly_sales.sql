SELECT sku, uom_norm, strftime(tran_date, '%Y-%m') AS year_month, year(tran_date)::INT AS sales_year,
    monthname(tran_date) AS month_name, sum(total_sales) AS total_sales
FROM shipment_history
GROUP BY ALL
HAVING sum(total_sales) <> 0

WITH alone AS (
    SELECT * FROM shipment_history QUALIFY count(*) OVER (PARTITION BY tracking_number) = 1
), charged AS (
    SELECT *, (
        SELECT coalesce(sum(charge), 0) FROM carrier_charges WHERE tracking_number = alone.tracking_number
    ) AS shipping
    FROM alone
)
SELECT sku, uom_norm, count(*) AS shipments, sum(total_sales) AS total_sales, sum(total_cost) AS total_cost,
    sum(shipping) AS total_shipping, sum(total_sales) - sum(total_cost) - sum(shipping) AS margin,
    count(*) FILTER (total_sales < total_cost + shipping) AS losing_shipments
FROM charged
GROUP BY sku, uom_norm

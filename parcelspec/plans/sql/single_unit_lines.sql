SELECT order_number, fulfillment_number, tracking_number, sku, uom_code, uom_quantity,
    @number(estimated_cost) AS estimated_cost
FROM shipping_lines
WHERE NOT @blank(tracking_number) AND uom_quantity = quantity AND quantity <> 0
    AND order_number IN (
        SELECT order_number FROM shipping_lines
        WHERE order_date BETWEEN @months_back(4) AND @run_date()
        GROUP BY order_number HAVING count(DISTINCT sku) = 1
    )

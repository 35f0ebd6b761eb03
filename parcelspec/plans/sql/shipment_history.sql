SELECT DISTINCT ON (shipment.tracking_number, sku, uom_norm) shipment.*, sales_status,
    coalesce(entry.total_sales, 0) AS total_sales, coalesce(entry.total_cost, 0) AS total_cost
FROM filled_shipments AS shipment
LEFT JOIN order_revenue AS entry
    ON entry.tracking_number = shipment.tracking_number AND parent_sku = sku
    AND ordered_at >= @months_back(4)
ORDER BY entry.total_sales DESC, entry.total_cost DESC, sales_status

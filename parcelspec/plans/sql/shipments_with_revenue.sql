SELECT tran_date, inv_date, shipment.tracking_number, sku, uom_code, uom_quantity, weight,
    sales_status, total_sales, total_cost
FROM single_unit_shipments AS shipment
LEFT JOIN order_revenue AS entry
    ON entry.tracking_number = shipment.tracking_number AND parent_sku IS NOT DISTINCT FROM sku
    AND ordered_at >= @months_back(4)

SELECT DISTINCT ON (inv_date, tracking_number, fulfillment_number, sku, uom_code, uom_quantity)
    inv_date, tracking_number, fulfillment_number, sku, uom_code, uom_quantity, run_date, cost, estimated_cost
FROM (
    SELECT *, false AS merged FROM cost_log
    UNION ALL BY NAME SELECT *, @run_date() AS run_date, true AS merged FROM shipment_costs
)
ORDER BY run_date DESC, merged DESC, cost DESC, estimated_cost DESC

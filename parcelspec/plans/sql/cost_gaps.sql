SELECT inv_date, weekofyear(inv_date)::INT AS iso_week, tracking_number, fulfillment_number, sku, uom_code,
    estimated_cost, cost, cost - estimated_cost AS cost_gap,
    cents::DOUBLE / nullif(estimated_cost * 100, 0)::DOUBLE AS deviation,
    (@quotient(cents, estimated_cost, 2))::VARCHAR || '%' AS deviation_label
FROM (SELECT *, (cost - estimated_cost) * 100 AS cents FROM cost_log)

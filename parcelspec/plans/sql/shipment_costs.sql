WITH summed AS (
    SELECT inv_date, tracking_number, fulfillment_number, sku, uom_code, uom_quantity,
        sum(charge) AS cost, max(estimated_cost) AS estimated_cost, sum(charge) - max(estimated_cost) AS gap
    FROM carrier_charges JOIN single_unit_lines USING (tracking_number)
    WHERE inv_date > @run_date() - 14
    GROUP BY ALL
)
SELECT inv_date, tracking_number, fulfillment_number, sku, uom_code, uom_quantity, @uom(uom_code) AS uom_norm,
    cost, estimated_cost, @quotient(gap, estimated_cost, 2) AS cost_change, weekofyear(inv_date)::INT AS iso_week
FROM summed

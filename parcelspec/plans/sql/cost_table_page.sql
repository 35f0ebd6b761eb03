SELECT row_number() OVER (
        ORDER BY deviation DESC, inv_date, tracking_number, fulfillment_number, sku, uom_code, cost, estimated_cost
    ) AS row_no,
    * EXCLUDE (deviation_label)
FROM cost_over_estimate
WHERE contains(lower(sku), 'hw-')
QUALIFY row_no BETWEEN 11 AND 20

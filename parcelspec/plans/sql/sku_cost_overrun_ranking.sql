WITH latest AS (
    SELECT DISTINCT ON (inv_date, tracking_number, fulfillment_number, sku, uom_code, uom_quantity) *
    FROM cost_log ORDER BY run_date DESC, cost DESC, estimated_cost DESC
), weekly AS (
    SELECT date_trunc('week', inv_date)::DATE AS week_start, sku, count(*) AS shipments,
        sum(cost) AS total_cost, sum(estimated_cost) AS total_estimated, total_cost - total_estimated AS overrun
    FROM latest WHERE sku IS NOT NULL AND cost IS NOT NULL AND estimated_cost <> 0
    GROUP BY week_start, sku HAVING overrun > 0
)
SELECT week_start, (row_number() OVER (PARTITION BY week_start ORDER BY overrun DESC, sku))::INT AS place,
    * EXCLUDE (week_start)
FROM weekly
QUALIFY place <= 20

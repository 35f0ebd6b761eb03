WITH replaced AS (
    SELECT tracking_number, sku, uom_norm,
        max(replacement) FILTER (measure = 'weight') AS new_weight,
        max(replacement) FILTER (measure = 'height') AS new_height,
        max(replacement) FILTER (measure = 'length') AS new_length,
        max(replacement) FILTER (measure = 'width') AS new_width
    FROM outlier_audit GROUP BY ALL
)
SELECT shipment.* REPLACE (
    coalesce(new_weight, weight::DOUBLE) AS weight,
    coalesce(new_height, height::DOUBLE) AS height,
    coalesce(new_length, length::DOUBLE) AS length,
    coalesce(new_width, width::DOUBLE) AS width)
FROM filled_shipments AS shipment LEFT JOIN replaced USING (tracking_number, sku, uom_norm)

WITH pairs AS (
    SELECT tran_date, inv_date, tracking_number, sku, uom_code, uom_quantity, weight, height, length, width,
        rank() OVER (PARTITION BY tran_date, tracking_number, sku, uom_code ORDER BY inv_date DESC) AS place
    FROM carrier_shipments JOIN single_unit_lines USING (tracking_number)
)
SELECT tran_date, inv_date, tracking_number, sku, uom_code, uom_quantity,
    max(weight) AS weight, max(height) AS height, max(length) AS length, max(width) AS width,
    place::BIGINT AS invoice_rank
FROM pairs
GROUP BY ALL

WITH gapped AS (
    SELECT tran_date, tracking_number, sku, @uom(uom_code) AS uom_norm, inv_date,
        nullif(weight, 0) AS weight,
        nullif(height, 0) AS height,
        nullif(length, 0) AS length,
        nullif(width, 0) AS width
    FROM shipment_archive
    WHERE COLUMNS(['tracking_number', 'tran_date', 'inv_date', 'sku', 'uom_code']) IS NOT NULL
), numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY tran_date, tracking_number, sku, uom_norm
        ORDER BY inv_date DESC, weight DESC, height DESC, length DESC, width DESC)::INT AS invoice_no
    FROM gapped
)
SELECT tran_date, tracking_number, sku, uom_norm, invoice_no, inv_date,
    first_value(weight IGNORE NULLS) OVER older AS weight,
    first_value(height IGNORE NULLS) OVER older AS height,
    first_value(length IGNORE NULLS) OVER older AS length,
    first_value(width IGNORE NULLS) OVER older AS width
FROM numbered
WINDOW older AS (
    PARTITION BY tran_date, tracking_number, sku, uom_norm
    ORDER BY invoice_no ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)

WITH billed AS (
    SELECT tracking_number, invoice_date, billed_weight
    FROM ups_invoices
    WHERE invoice_date IS NOT NULL AND billed_weight > 0 AND NOT @blank(tracking_number)
    QUALIFY row_number() OVER (PARTITION BY tracking_number ORDER BY invoice_date DESC, billed_weight DESC) = 1
), packed AS (
    SELECT tracking_number, max(weight) AS scale_weight,
        (max((height * 100)::HUGEINT * (length * 100)::HUGEINT * (width * 100)::HUGEINT) - 1) // 139000000 + 1 AS bulk,
        greatest(ceil(scale_weight)::HUGEINT, bulk) AS due
    FROM box_dimensions
    WHERE weight > 0 AND height > 0 AND length > 0 AND width > 0
    GROUP BY tracking_number
)
SELECT billed.*, charge, scale_weight,
    bulk::DECIMAL(38, 2) AS dim_weight, due::DECIMAL(38, 2) AS due_weight,
    CASE sign((billed_weight * 100)::HUGEINT - due * 100)
        WHEN 1 THEN 'over' WHEN -1 THEN 'under' WHEN 0 THEN 'agree' ELSE 'no_box' END AS status
FROM billed
JOIN (SELECT tracking_number, sum(net_amount) AS charge FROM ups_invoices GROUP BY ALL) USING (tracking_number)
LEFT JOIN packed USING (tracking_number)

WITH charges AS (
    SELECT 'fedex' AS carrier, invoice_date AS tran_date, invoice_date AS inv_date,
        tracking_prefix || tracking_id AS tracking_number, max(net_charge) AS charge
    FROM fedex_invoices GROUP BY ALL
    UNION ALL
    SELECT 'ups', transaction_date, invoice_date, tracking_number, sum(net_amount) FROM ups_invoices GROUP BY ALL
    UNION ALL
    SELECT DISTINCT 'usps', tran_date, inv_date, tracking_number, amount FROM usps_statements
)
SELECT * FROM charges WHERE NOT @blank(tracking_number)

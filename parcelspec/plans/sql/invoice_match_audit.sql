WITH parcels AS (
    SELECT carrier, sum(charge) AS charge,
        CASE WHEN tracking_number IN (SELECT tracking_number FROM single_unit_lines) THEN 'single_unit'
             WHEN tracking_number IN (SELECT tracking_number FROM shipping_lines) THEN 'other_order'
             ELSE 'no_order' END AS status
    FROM carrier_charges GROUP BY carrier, tracking_number
    UNION ALL
    SELECT 'none', NULL, 'not_invoiced'
    FROM shipping_lines ANTI JOIN carrier_charges USING (tracking_number)
    WHERE NOT @blank(tracking_number) GROUP BY tracking_number
)
SELECT carrier, status, count(*) AS parcels, coalesce(sum(charge), 0) AS total_charge FROM parcels GROUP BY ALL

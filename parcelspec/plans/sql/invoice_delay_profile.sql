WITH delays AS (
    SELECT carrier, strftime(tran_date, '%Y-%m') AS ship_month, (inv_date - tran_date)::INT AS delay, charge
    FROM carrier_charges WHERE carrier <> 'fedex' AND delay IS NOT NULL
)
SELECT carrier, ship_month, count(*) AS charges,
    list(delay ORDER BY delay)[(50 * count(*) + 99) // 100] AS median_days,
    list(delay ORDER BY delay)[(95 * count(*) + 99) // 100] AS p95_days,
    max(delay) AS max_days, count(*) FILTER (delay > 14) AS late_charges,
    coalesce(sum(charge) FILTER (delay > 14), 0) AS late_amount
FROM delays
GROUP BY carrier, ship_month

SELECT tracking_number, inv_date,
    sum(DISTINCT amount) FILTER (feed = 'monthly') AS monthly_amount,
    sum(DISTINCT amount) FILTER (feed = 'weekly') AS weekly_amount,
    CASE WHEN count(DISTINCT feed) = 1 THEN min(feed) || '_only'
         WHEN monthly_amount IS NOT DISTINCT FROM weekly_amount THEN 'agree' ELSE 'differ' END AS status
FROM postal_transactions
GROUP BY tracking_number, inv_date

SELECT day, count(*) AS loaded
FROM (SELECT @date(transaction_date) AS day FROM usps_weekly)
WHERE day IS NOT NULL
GROUP BY day

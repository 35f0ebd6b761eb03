-- Both postal feeds, typed and without any look-back.
WITH typed AS (
    SELECT feed, @date(postmark_date) AS tran_date, @date(transaction_date) AS inv_date,
        replace(tracking_number, '''', '') AS tracking_number, weight_lb AS weight, package_height AS height,
        package_length AS length, package_width AS width, transaction_amount AS amount
    FROM (SELECT 'monthly' AS feed, * FROM usps_monthly UNION ALL SELECT 'weekly', * FROM usps_weekly)
)
SELECT * FROM typed WHERE inv_date IS NOT NULL AND NOT @blank(tracking_number)

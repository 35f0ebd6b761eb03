SELECT DISTINCT * EXCLUDE (feed)
FROM postal_transactions
WHERE inv_date > if(feed = 'monthly', @months_back(4), @months_back(2))

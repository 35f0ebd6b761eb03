SELECT day FROM weekly_feed_days

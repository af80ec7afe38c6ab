-- The number of rows in each of the eight feeds, repeats included.
SELECT 'user_accounts' AS table_name, count(*) AS rows_read FROM user_accounts
UNION ALL SELECT 'web_events', count(*) FROM web_events
UNION ALL SELECT 'subscriptions', count(*) FROM subscriptions
UNION ALL SELECT 'newsletter', count(*) FROM newsletter
UNION ALL SELECT 'push_subscribers', count(*) FROM push_subscribers
UNION ALL SELECT 'social_events', count(*) FROM social_events
UNION ALL SELECT 'affiliate_clicks', count(*) FROM affiliate_clicks
UNION ALL SELECT 'demographics', count(*) FROM demographics

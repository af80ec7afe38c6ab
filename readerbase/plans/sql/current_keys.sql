-- The key and user of the current rows of the eight feeds.
SELECT 'user_accounts' AS table_name, user_id AS row_key, user_id FROM {{current_accounts}}
UNION SELECT 'web_events', event_id, user_id FROM web_events
UNION SELECT 'subscriptions', subscription_id, user_id FROM {{current_subscriptions}}
UNION SELECT 'newsletter', record_id, user_id FROM newsletter
UNION SELECT 'push_subscribers', subscriber_id, user_id FROM {{current_push_subscribers}}
UNION SELECT 'social_events', engagement_id, user_id FROM social_events
UNION SELECT 'affiliate_clicks', click_id, user_id FROM affiliate_clicks
UNION SELECT 'demographics', demo_id, user_id FROM demographics

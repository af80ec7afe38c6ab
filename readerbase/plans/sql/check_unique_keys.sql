-- Key values that occur more than once.
WITH claims(table_name, column_name, key_value, key_kind) AS (
    SELECT 'user_accounts', 'user_id', user_id, 'primary' FROM user_accounts
    UNION ALL SELECT 'web_events', 'event_id', event_id, 'primary' FROM web_events
    UNION ALL SELECT 'subscriptions', 'subscription_id', subscription_id, 'primary' FROM subscriptions
    UNION ALL SELECT 'newsletter', 'record_id', record_id, 'primary' FROM newsletter
    UNION ALL
    SELECT 'push_subscribers', 'subscriber_id', subscriber_id, 'primary' FROM push_subscribers
    UNION ALL SELECT 'social_events', 'engagement_id', engagement_id, 'primary' FROM social_events
    UNION ALL SELECT 'affiliate_clicks', 'click_id', click_id, 'primary' FROM affiliate_clicks
    UNION ALL SELECT 'demographics', 'demo_id', demo_id, 'primary' FROM demographics
    UNION ALL SELECT 'user_accounts', 'email', email, 'unique' FROM {{current_accounts}}
    UNION ALL
    SELECT 'subscriptions', 'billing_customer_id', billing_customer_id, 'unique'
    FROM {{current_subscriptions}}
    UNION ALL
    SELECT 'push_subscribers', 'external_id', external_id, 'unique' FROM {{current_push_subscribers}}
    UNION ALL SELECT 'demographics', 'user_id', user_id, 'unique' FROM demographics
)
SELECT *, count(key_value) AS occurrences FROM claims GROUP BY ALL HAVING occurrences > 1

-- Each subscriber's most recently started active subscription.
SELECT user_id, subscription_id, plan_id, amount, billing_cycle_count, next_billing_date, started_at,
    count(*) OVER (PARTITION BY user_id) AS active_subscriptions
FROM {{current_subscriptions}}
WHERE status = 'active'
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY started_at DESC, subscription_id DESC) = 1

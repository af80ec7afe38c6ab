-- The fate of every distinct row of the five daily feeds under the target tables' constraints.
WITH accounts AS (
    SELECT min(user_id) AS user_id FROM {{current_accounts}}
    WHERE greatest(length(email) - 254, length(first_name) - 100, length(last_name) - 100) <= 0
    GROUP BY email
), events AS (
    SELECT 'web_events' AS table_name, event_id AS row_key, created_at, user_id FROM web_events
    UNION SELECT 'social_events', engagement_id, created_at, user_id FROM social_events
    UNION SELECT 'affiliate_clicks', click_id, created_at, user_id FROM affiliate_clicks
), versions AS (
    SELECT DISTINCT table_name, row_key, created_at AS version_at, user_id, NULL AS claim,
        rule IS NULL AS valid
    FROM events LEFT JOIN {{check_row_constraints}} USING (table_name, row_key)
    UNION
    SELECT 'subscriptions', subscription_id, updated_at, user_id, billing_customer_id,
        length(billing_customer_id) <= 50 AND length(currency) <= 3
        AND plan_id IN ('sports_plus', 'home_delivery', 'digital_all_access')
        AND status IN ('active', 'canceled', 'past_due')
        AND coalesce(payment_method IN ('credit_card', 'paypal'), true)
    FROM subscriptions
    UNION
    SELECT 'push_subscribers', subscriber_id, updated_at, user_id, external_id,
        user_id IS NOT NULL AND length(external_id) <= 100
        AND platform IN ('web_desktop', 'web_mobile', 'ios', 'android')
    FROM push_subscribers
), screened AS (
    SELECT *, CASE WHEN NOT valid THEN 'invalid'
        WHEN user_id IS NOT NULL AND user_id NOT IN (FROM accounts) THEN 'orphan' END AS fault
    FROM versions
), aged AS (
    SELECT *, coalesce(fault, CASE
        WHEN version_at < max(version_at) OVER (PARTITION BY table_name, row_key, fault)
        THEN 'superseded' END) AS refusal
    FROM screened
)
SELECT table_name, row_key, version_at, coalesce(refusal, CASE
    WHEN claim IS NOT NULL AND row_key > min(row_key) OVER (PARTITION BY table_name, claim, refusal)
    THEN 'conflicting' ELSE 'loaded' END) AS status
FROM aged

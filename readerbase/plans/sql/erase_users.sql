-- The effect of the erasure requests on each table.
WITH holdings AS (
    SELECT 'user_accounts' AS table_name, user_id FROM user_accounts
    UNION ALL SELECT 'web_events', user_id FROM web_events
    UNION ALL SELECT 'subscriptions', user_id FROM subscriptions
    UNION ALL SELECT 'newsletter', user_id FROM newsletter
    UNION ALL SELECT 'push_subscribers', user_id FROM push_subscribers
    UNION ALL SELECT 'social_events', user_id FROM social_events
    UNION ALL SELECT 'affiliate_clicks', user_id FROM affiliate_clicks
    UNION ALL SELECT 'demographics', user_id FROM demographics
    UNION ALL SELECT 'identity_bridge', user_id FROM {{device_owners}}
    UNION ALL SELECT 'prior_store', user_id FROM prior_store
), erased AS (
    SELECT unnest(user_ids) FROM user_requests WHERE request_type = 'erase'
), fates AS (
    SELECT *, CASE WHEN table_name = 'prior_store' OR (user_id IN (FROM erased)) IS NOT TRUE THEN 'kept'
        WHEN table_name IN ('web_events', 'newsletter') THEN 'nulled' ELSE 'deleted' END AS fate
    FROM holdings
), listed AS (
    SELECT table_name FROM {{delivered_rows}} UNION ALL VALUES ('identity_bridge'), ('prior_store')
)
SELECT table_name, count(fate) AS rows_before, count(*) FILTER (fate = 'deleted') AS rows_deleted,
    count(*) FILTER (fate = 'nulled') AS rows_nulled, count(*) FILTER (fate <> 'deleted') AS rows_after,
    count(DISTINCT user_id) FILTER (fate = 'kept') AS users_after
FROM listed LEFT JOIN fates USING (table_name)
GROUP BY table_name

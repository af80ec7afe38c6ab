-- Per table, the current rows that belong to no account.
WITH strays AS (
    FROM (FROM {{current_keys}} UNION ALL SELECT 'prior_store', user_id, user_id FROM prior_store)
    ANTI JOIN user_accounts USING (user_id)
)
SELECT source, count(row_key) AS orphan_rows
FROM unnest(['subscriptions', 'newsletter', 'push_subscribers', 'social_events', 'affiliate_clicks',
    'demographics', 'prior_store']) listed(source)
LEFT JOIN strays ON table_name = source
GROUP BY source

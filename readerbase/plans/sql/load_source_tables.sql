-- What becomes of the rows of each feed in a full load.
WITH unique_values AS (
    SELECT 'user_accounts' AS table_name, user_id AS row_key, email AS claim
    FROM {{current_accounts}}
    UNION ALL
    SELECT 'subscriptions', subscription_id, billing_customer_id FROM {{current_subscriptions}}
    UNION ALL
    SELECT 'push_subscribers', subscriber_id, external_id FROM {{current_push_subscribers}}
    UNION ALL
    SELECT 'demographics', demo_id, user_id FROM demographics
), kept AS (
    SELECT * FROM {{current_keys}} LEFT JOIN unique_values USING (table_name, row_key)
), sound AS (
    SELECT * FROM kept ANTI JOIN {{check_row_constraints}} USING (table_name, row_key)
), attached AS (
    SELECT * FROM sound
    WHERE table_name = 'user_accounts' OR user_id IS NULL OR user_id IN (
        SELECT min(row_key) FROM sound WHERE table_name = 'user_accounts' GROUP BY claim
    )
), loaded AS (
    SELECT * FROM attached
    QUALIFY claim IS NULL OR row_key = min(row_key) OVER (PARTITION BY table_name, claim)
), funnel AS (
    SELECT table_name, rows_read,
        (SELECT count(*) FROM kept WHERE table_name = feed.table_name) AS n_kept,
        (SELECT count(*) FROM sound WHERE table_name = feed.table_name) AS n_sound,
        (SELECT count(*) FROM attached WHERE table_name = feed.table_name) AS n_attached,
        (SELECT count(*) FROM loaded WHERE table_name = feed.table_name) AS rows_loaded
    FROM {{delivered_rows}} feed
)
SELECT table_name, rows_read, rows_read - n_kept AS rows_superseded,
    n_kept - n_sound AS rows_invalid, n_sound - n_attached AS rows_orphaned,
    n_attached - rows_loaded AS rows_conflicting, rows_loaded
FROM funnel

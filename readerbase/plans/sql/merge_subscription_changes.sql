-- The current subscriptions with their first load time and this week's action.
WITH history AS (
    SELECT subscription_id, min(created_at) AS first_load, max(created_at) AS last_load
    FROM subscriptions GROUP BY subscription_id
)
SELECT newest.* REPLACE (first_load AS created_at),
    CASE WHEN first_load >= TIMESTAMP '2026-05-25' THEN 'inserted'
        WHEN last_load < TIMESTAMP '2026-05-25' THEN 'unchanged'
        WHEN newest.created_at >= TIMESTAMP '2026-05-25' THEN 'updated' ELSE 'stale' END AS action
FROM {{current_subscriptions}} newest JOIN history USING (subscription_id)

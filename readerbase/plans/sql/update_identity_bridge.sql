-- Last week's device owners, extended by this week's events.
WITH spans AS (
    SELECT user_pseudo_id, created_at >= TIMESTAMP '2026-05-25' AS recent,
        first(user_id ORDER BY event_timestamp, user_id) FILTER (user_id IS NOT NULL) AS user_id,
        min(event_timestamp) AS since, max(event_timestamp) AS until
    FROM web_events GROUP BY 1, 2
)
SELECT user_pseudo_id, coalesce(kept.user_id, added.user_id) AS user_id,
    least(kept.since, added.since) AS first_seen_at, greatest(kept.until, added.until) AS last_seen_at,
    CASE WHEN kept.user_id IS NULL THEN 'inserted'
        WHEN first_seen_at = kept.since AND last_seen_at = kept.until THEN 'unchanged'
        ELSE 'widened' END AS action
FROM (FROM spans WHERE NOT recent AND user_id IS NOT NULL) kept
FULL JOIN (FROM spans WHERE recent) added USING (user_pseudo_id)
WHERE coalesce(kept.user_id, added.user_id) IS NOT NULL

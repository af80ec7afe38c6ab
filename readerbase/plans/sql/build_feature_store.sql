-- One row per account, with the columns of the store, zeros for absent sources and no model results.
WITH joined AS (
    SELECT * EXCLUDE last_event_date, pageviews_per_session AS avg_pages_per_session,
        coalesce(DATE '2026-06-01' - last_event_date, 365)::INT AS days_since_last_visit
    FROM (
        SELECT user_id, (DATE '2026-06-01' - created_at::DATE)::INT AS account_age_days
        FROM {{current_accounts}}
    )
    LEFT JOIN {{web_features}} USING (user_id)
    LEFT JOIN {{content_affinity}} USING (user_id)
    LEFT JOIN {{subscription_features}} USING (user_id)
    LEFT JOIN {{newsletter_features}} USING (user_id)
    LEFT JOIN {{social_features}} USING (user_id)
    LEFT JOIN {{commerce_features}} USING (user_id)
    LEFT JOIN {{demographic_features}} USING (user_id)
)
(SELECT * FROM prior_store WHERE false)
UNION ALL BY NAME
SELECT coalesce(COLUMNS(*), '0'), coalesce(total_sessions, 0) = 0 AS is_new_user,
    TIMESTAMP '2026-06-01' AS created_at, TIMESTAMP '2026-06-01' AS updated_at
FROM joined

-- The current accounts with their first creation time, email hash and this week's action.
WITH history AS (
    SELECT user_id, arg_min(created_at, updated_at) AS first_created, min(updated_at) AS first_version
    FROM user_accounts GROUP BY user_id
)
SELECT newest.* REPLACE (first_created AS created_at),
    sha256(lower(trim(email, ' '))) AS hashed_email,
    CASE WHEN first_version >= TIMESTAMP '2026-05-25' THEN 'inserted'
        WHEN updated_at >= TIMESTAMP '2026-05-25' THEN 'updated' ELSE 'unchanged' END AS action
FROM {{current_accounts}} newest JOIN history USING (user_id)

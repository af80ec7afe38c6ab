-- The current push subscribers, tied to accounts by external id.
SELECT newest.* REPLACE (
        coalesce(newest.user_id, account.user_id) AS user_id,
        (SELECT min(created_at) FROM push_subscribers WHERE subscriber_id = newest.subscriber_id)
            AS created_at
    ),
    CASE WHEN newest.user_id IS NOT NULL THEN 'given'
        WHEN account.user_id IS NOT NULL THEN 'stitched' ELSE 'unmatched' END AS resolution
FROM {{current_push_subscribers}} newest
LEFT JOIN {{current_accounts}} account ON account.user_id = lower(trim(external_id, ' '))

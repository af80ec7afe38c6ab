-- Current rows and device owners whose account does not exist.
SELECT *
FROM (
    FROM {{current_keys}}
    UNION ALL SELECT 'identity_bridge', user_pseudo_id, user_id FROM {{device_owners}}
)
ANTI JOIN user_accounts USING (user_id)
WHERE user_id IS NOT NULL

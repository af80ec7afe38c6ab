-- The newest version of each account.
SELECT DISTINCT ON (user_id) * FROM user_accounts ORDER BY updated_at DESC

-- The account base in one row.
SELECT count(user_id) AS total_users, count(DISTINCT email) AS unique_emails,
    round(avg(account_age_days))::BIGINT AS avg_account_age_days,
    min(created_at)::DATE AS earliest_signup, max(created_at)::DATE AS latest_signup,
    count(*) FILTER (is_registered) AS registered_users
FROM {{current_accounts}}

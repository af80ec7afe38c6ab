-- Each reader's most recently synced email profile, with its rates held between 0 and 1.
SELECT user_id, newsletter_count, least(greatest(open_rate, 0), 1)::DECIMAL(5, 4) AS open_rate,
    least(greatest(click_through_rate, 0), 1)::DECIMAL(5, 4) AS click_through_rate,
    email_engagement_score, COLUMNS('^nl_')
FROM {{graded_profiles}}
WHERE user_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY user_id ORDER BY last_synced_at DESC NULLS LAST, record_id DESC
) = 1

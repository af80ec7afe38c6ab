-- The email profiles, resolved by address, with tier and newsletter roll-ups.
SELECT record_id, coalesce(user_id, if(len(holders) = 1, holders[1], NULL)) AS user_id, email,
    open_rate, click_through_rate,
    CASE WHEN user_id IS NOT NULL THEN 'given' WHEN holders IS NULL THEN 'unmatched'
        WHEN len(holders) = 1 THEN 'stitched' ELSE 'ambiguous' END AS resolution,
    email_engagement_score, engagement_tier, newsletter_count,
    nullif(array_to_string(list_where(
        ['nl_sports_alerts', 'nl_morning_report', 'nl_page_six_daily', 'nl_celebrity_news',
            'nl_evening_update', 'nl_post_opinion', 'nl_breaking_news', 'nl_real_estate',
            'nl_tech_news', 'nl_lifestyle_weekly'],
        list_value(*COLUMNS('^nl_'))
    ), '|'), '') AS subscribed_newsletters
FROM {{graded_profiles}} LEFT JOIN {{email_holders}} ON address = lower(trim(email, ' '))

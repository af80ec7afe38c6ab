-- The email profiles with their engagement grade and the number of model newsletters they hold.
SELECT *, ((open_rate >= 0.15)::INT + (open_rate >= 0.35)::INT)::SMALLINT AS email_engagement_score,
    ['low', 'medium', 'high'][email_engagement_score + 1] AS engagement_tier,
    list_sum([nl_sports_alerts, nl_morning_report, nl_page_six_daily, nl_celebrity_news,
        nl_evening_update, nl_post_opinion]::INT[])::SMALLINT AS newsletter_count
FROM newsletter

-- Email profiles by engagement tier.
SELECT engagement_tier, count(*) AS users,
    avg(open_rate)::DECIMAL(24, 12)::DECIMAL(5, 3) AS avg_open_rate,
    avg(click_through_rate)::DECIMAL(24, 12)::DECIMAL(5, 3) AS avg_click_rate,
    round(avg(newsletter_count))::BIGINT AS avg_newsletters_subscribed
FROM {{graded_profiles}}
GROUP BY ALL

-- The percentage of stored readers that each source reaches.
WITH reached AS (
    SELECT total_sessions > 0 AS web_pct, has_subscription AS subscription_pct,
        open_rate > 0 AS email_pct, total_comments > 0 AS social_pct,
        total_affiliate_clicks > 0 AS commerce_pct, age_score > 0 AS demographic_pct
    FROM prior_store
)
SELECT avg(100 * COLUMNS(*)::INT)::DECIMAL(24, 10)::DECIMAL(4, 1),
    coalesce(10 * sum(web_pct::INT) < 9 * count(*), true) AS web_alert,
    coalesce(10 * sum(demographic_pct::INT) < 6 * count(*), true) AS demographic_alert
FROM reached

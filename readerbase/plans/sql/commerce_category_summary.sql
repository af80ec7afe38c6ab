-- Affiliate clicks by product category.
SELECT product_category, count(*) AS clicks, count(DISTINCT user_id) AS unique_users,
    avg(transaction_amount)::DECIMAL(24, 10)::DECIMAL(10, 2) AS avg_revenue,
    count(*) FILTER (converted) AS conversions,
    avg(100 * converted::INT)::DECIMAL(24, 10)::DECIMAL(4, 1) AS conversion_rate_pct
FROM (SELECT DISTINCT * FROM affiliate_clicks)
GROUP BY ALL

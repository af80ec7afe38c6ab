-- The size of each daily load against the one before.
WITH arrivals AS (
    SELECT 'web_events' AS table_name, created_at FROM web_events
    UNION ALL SELECT 'subscriptions', created_at FROM subscriptions
    UNION ALL SELECT 'push_subscribers', created_at FROM push_subscribers
    UNION ALL SELECT 'social_events', created_at FROM social_events
    UNION ALL SELECT 'affiliate_clicks', created_at FROM affiliate_clicks
)
SELECT *, lag(row_count) OVER (PARTITION BY table_name ORDER BY load_date) AS previous_row_count,
    (row_count - previous_row_count) / previous_row_count AS relative_change,
    (5 * abs(row_count - previous_row_count) > previous_row_count) IS TRUE AS alert
FROM (SELECT table_name, created_at::DATE AS load_date, count(*) AS row_count FROM arrivals GROUP BY ALL)

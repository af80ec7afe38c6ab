-- Per feed and day: the events stored last week, read since the high-water mark, and stored now.
WITH arrivals AS (
    SELECT 'web_events' AS table_name, event_id AS id, event_date AS event_day, created_at
    FROM web_events
    UNION ALL SELECT 'social_events', engagement_id, engaged_at::DATE, created_at FROM social_events
    UNION ALL
    SELECT 'affiliate_clicks', click_id, click_timestamp::DATE, created_at FROM affiliate_clicks
), marked AS (
    SELECT *, created_at < TIMESTAMP '2026-05-25' AS early,
        max(created_at) FILTER (early) OVER (PARTITION BY table_name) AS mark
    FROM arrivals
)
SELECT table_name, event_day, count(DISTINCT id) FILTER (early) AS rows_before,
    count(*) FILTER (mark IS NULL OR created_at >= mark - INTERVAL 3 DAY) AS rows_read,
    count(DISTINCT id) FILTER (NOT early) AS rows_added, count(DISTINCT id) AS rows_after
FROM marked
GROUP BY ALL

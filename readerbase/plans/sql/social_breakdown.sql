-- Social events and their users by type.
SELECT *, (100 * event_count / sum(event_count) OVER ())::DECIMAL(24, 10)::DECIMAL(4, 1) AS pct
FROM (
    SELECT event_type, count(DISTINCT engagement_id) AS event_count,
        count(DISTINCT user_id) AS unique_users
    FROM social_events GROUP BY ALL
)

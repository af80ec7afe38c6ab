-- Each visit, a stretch of a session without a pause of over 30 minutes.
WITH pauses AS (
    SELECT *, event_timestamp - lag(event_timestamp) OVER (
        PARTITION BY user_pseudo_id, session_id ORDER BY event_timestamp
    ) AS pause
    FROM {{distinct_web_events}} WHERE session_id IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTE) OVER (
        PARTITION BY user_pseudo_id, session_id ORDER BY event_timestamp
    ) AS visit
    FROM pauses
)
SELECT user_pseudo_id, session_id, min(event_timestamp) AS started_at,
    max(event_timestamp) AS ended_at, count(*) AS event_count,
    sum(engagement_time_msec)::BIGINT AS engagement_msec,
    event_count = 1 AND engagement_msec < 10000 AS bounced
FROM numbered
GROUP BY user_pseudo_id, session_id, visit

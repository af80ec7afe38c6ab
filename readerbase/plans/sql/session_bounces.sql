-- Each session's span and engagement, and whether it was one brief event.
SELECT user_pseudo_id, session_id, min(event_timestamp) AS started_at,
    max(event_timestamp) AS ended_at, count(*) AS event_count,
    sum(engagement_time_msec)::BIGINT AS engagement_msec,
    event_count = 1 AND engagement_msec < 10000 AS bounced
FROM {{distinct_web_events}}
WHERE session_id IS NOT NULL
GROUP BY user_pseudo_id, session_id

-- Each reader's web features after stitching, and what stitching added to them.
WITH hits AS (
    SELECT stitched.*, device_category, engagement_time_msec, is_bounce
    FROM {{stitch_web_events}} stitched JOIN {{distinct_web_events}} USING (event_id)
), delivered AS (
    SELECT user_id, count(DISTINCT event_id) AS events, count(DISTINCT session_id) AS sessions
    FROM web_events GROUP BY user_id
)
SELECT behaviour.*, total_pageviews - events AS stitched_events,
    total_sessions - sessions AS sessions_gained
FROM {{web_behaviour}} behaviour JOIN delivered USING (user_id)

-- Each reader's web features over `hits`, which the enclosing statement defines.
SELECT user_id, count(DISTINCT session_id)::INT AS total_sessions, count(*)::INT AS total_pageviews,
    count(DISTINCT event_date)::INT AS active_days,
    (avg(engagement_time_msec) / 1000)::DECIMAL(24, 10)::DECIMAL(10, 2) AS avg_session_duration,
    coalesce(count(*) / nullif(total_sessions, 0), 0)::DECIMAL(24, 10)::DECIMAL(8, 4)
        AS pageviews_per_session,
    (count(DISTINCT if(is_bounce, session_id, NULL)) / greatest(total_sessions, 1))
        ::DECIMAL(24, 10)::DECIMAL(5, 4) AS bounce_rate,
    avg(if(device_category = 'mobile', 1, 0))::DECIMAL(24, 10)::DECIMAL(5, 4) AS mobile_ratio,
    avg(if(device_category = 'desktop', 1, 0))::DECIMAL(24, 10)::DECIMAL(5, 4) AS desktop_ratio,
    max(event_date) AS last_event_date
FROM hits
WHERE user_id IS NOT NULL
GROUP BY user_id

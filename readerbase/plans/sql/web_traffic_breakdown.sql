-- Events and devices per value of three dimensions.
WITH hits AS {{distinct_web_events}},
tagged AS (
    SELECT user_pseudo_id, unnest(['event_name', 'device_category', 'page_category']) AS dimension,
        unnest([event_name, device_category, page_category]) AS dimension_value
    FROM hits
)
SELECT dimension, dimension_value, count(*) AS event_count,
    count(DISTINCT user_pseudo_id) AS unique_users,
    (100 * count(*) / (SELECT count(*) FROM hits))::DECIMAL(24, 10)::DECIMAL(4, 1) AS pct
FROM tagged
GROUP BY dimension, dimension_value

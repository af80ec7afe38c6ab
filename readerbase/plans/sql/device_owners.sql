-- The first account to sign in on each device, and when the device was seen.
SELECT user_pseudo_id,
    first(user_id ORDER BY event_timestamp, user_id) FILTER (user_id IS NOT NULL) AS user_id,
    min(event_timestamp) AS first_seen_at, max(event_timestamp) AS last_seen_at
FROM web_events
GROUP BY user_pseudo_id
HAVING count(user_id) > 0

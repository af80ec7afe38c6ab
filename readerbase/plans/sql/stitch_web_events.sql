-- Each event with its account, taken from its device's owner when it was signed out.
SELECT event_id, coalesce(hit.user_id, device.user_id) AS user_id, user_pseudo_id, event_date,
    event_timestamp, session_id,
    CASE WHEN hit.user_id IS NOT NULL THEN 'given'
        WHEN device.user_id IS NOT NULL THEN 'stitched' ELSE 'unmatched' END AS resolution
FROM {{distinct_web_events}} hit LEFT JOIN {{device_owners}} device USING (user_pseudo_id)

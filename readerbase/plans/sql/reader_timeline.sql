-- The looked-up readers' events of May, signed-out ones included, numbered in time order.
SELECT event_id, owned.user_id,
    row_number() OVER (PARTITION BY owned.user_id ORDER BY hit.event_timestamp, event_id)
        AS position,
    resolution, hit.user_pseudo_id, event_name, hit.event_date, hit.event_timestamp, hit.session_id,
    device_category, page_category, page_path, engagement_time_msec
FROM {{stitch_web_events}} owned JOIN {{distinct_web_events}} hit USING (event_id)
WHERE hit.event_date BETWEEN DATE '2026-05-01' AND DATE '2026-05-31'
    AND owned.user_id IN (SELECT unnest(user_ids) FROM user_requests WHERE request_type = 'lookup')

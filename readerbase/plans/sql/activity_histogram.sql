-- Devices per band of event volume.
WITH devices AS (
    SELECT count(DISTINCT event_id) AS events FROM web_events GROUP BY user_pseudo_id
), bands(events_bucket, bucket_order, events) AS (
    VALUES ('0-49', 1, 0), ('50-99', 2, 50), ('100-199', 3, 100), ('200-499', 4, 200), ('500+', 5, 500)
)
SELECT events_bucket, bucket_order, count(*) AS user_count
FROM devices ASOF JOIN bands USING (events)
GROUP BY ALL

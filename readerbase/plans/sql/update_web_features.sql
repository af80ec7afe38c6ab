-- Per weekly delivery, the readers whose stitched events it changed, and their features after it.
WITH delivered AS (
    SELECT *, least(greatest(floor((created_at::DATE - DATE '2026-04-27') / 7), 0), 5) AS came_in
    FROM {{distinct_web_events}}
), known AS (
    SELECT * REPLACE (coalesce(user_id, arg_min(user_id, (event_timestamp, user_id))
        FILTER (user_id IS NOT NULL) OVER (PARTITION BY delivery, user_pseudo_id)) AS user_id)
    FROM delivered JOIN range(6) AS deliveries(delivery) ON came_in <= delivery
), flows AS (
    SELECT delivery, user_id, count(*) FILTER (came_in = delivery) AS events_added,
        count(*) FILTER (came_in < delivery AND was_theirs IS NULL) AS events_claimed,
        count(*) FILTER (came_in IS NULL) AS events_lost
    FROM known
    FULL JOIN (SELECT delivery + 1 AS delivery, user_id, event_id, true AS was_theirs FROM known)
        USING (delivery, user_id, event_id)
    WHERE user_id IS NOT NULL AND delivery < 6
    GROUP BY ALL
), hits AS (
    SELECT * REPLACE (delivery || user_id AS user_id) FROM known
)
SELECT delivery::INT AS delivery, flows.* EXCLUDE delivery, profile.* EXCLUDE user_id
FROM flows
JOIN (FROM {{web_behaviour}} JOIN {{section_shares}} USING (user_id)) profile
    ON profile.user_id = delivery || flows.user_id
WHERE events_added + events_claimed + events_lost > 0

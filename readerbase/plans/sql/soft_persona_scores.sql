-- Each clusterable reader's share of exp(-distance) per persona of the newest approved run.
WITH weights AS (
    SELECT *, exp(min(distance) OVER (PARTITION BY user_id) - distance) AS weight
    FROM {{run_distances}} WHERE age = 1 AND eligible
)
SELECT user_id, persona_label, sum(weight) / sum(sum(weight)) OVER (PARTITION BY user_id) AS score
FROM weights
GROUP BY user_id, persona_label

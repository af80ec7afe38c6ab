-- The stored persona mix against that of the newest approved run.
WITH stored AS (
    SELECT persona_label, count(*) AS n, sum(count(*)) OVER () AS total
    FROM prior_store WHERE persona_label IS NOT NULL GROUP BY persona_label
), fresh AS (
    SELECT persona_label, count(*) AS n, sum(count(*)) OVER () AS total
    FROM {{run_distances}} WHERE age = 1 AND eligible AND is_nearest GROUP BY persona_label
)
SELECT persona_label, coalesce(stored.n, 0) AS previous_users, coalesce(fresh.n, 0) AS current_users,
    coalesce(stored.n / stored.total, 0) AS previous_share,
    coalesce(fresh.n / fresh.total, 0) AS current_share,
    (current_share - previous_share) / nullif(previous_share, 0) AS relative_change,
    (10 * abs(fresh.n * stored.total - stored.n * fresh.total) > 3 * stored.n * fresh.total)
        IS NOT FALSE AS alert
FROM stored FULL JOIN fresh USING (persona_label)

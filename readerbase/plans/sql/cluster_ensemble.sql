-- Each clusterable reader's majority cluster, in the newest approved run's numbering.
WITH assigned AS {{run_assignments}},
translation AS (
    SELECT other.run_id, other.cluster_id, newest.cluster_id AS stands_for
    FROM assigned other JOIN (FROM assigned WHERE age = 1) newest USING (user_id)
    GROUP BY other.run_id, other.cluster_id, newest.cluster_id
    QUALIFY row_number() OVER (
        PARTITION BY other.run_id, other.cluster_id ORDER BY count(*) DESC, newest.cluster_id
    ) = 1
)
SELECT user_id, stands_for AS cluster_id, count(*)::INT AS votes
FROM assigned JOIN translation USING (run_id, cluster_id)
GROUP BY user_id, stands_for
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY votes DESC, stands_for) = 1

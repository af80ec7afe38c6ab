-- The adjusted Rand index of every two of the three newest approved runs.
WITH assigned AS {{run_assignments}}, runs AS {{recent_runs}},
cells AS (
    SELECT a.run_id AS run_a, b.run_id AS run_b, grouping(a.cluster_id, b.cluster_id) AS level,
        count(*) * (count(*) - 1) / 2 AS pairs
    FROM assigned a JOIN assigned b USING (user_id)
    GROUP BY a.run_id, b.run_id, CUBE (a.cluster_id, b.cluster_id)
), sums AS (
    SELECT run_a, run_b, sum(pairs) FILTER (level = 0) AS in_both, sum(pairs) FILTER (level = 1) AS in_a,
        sum(pairs) FILTER (level = 2) AS in_b,
        in_a * in_b / nullif(sum(pairs) FILTER (level = 3), 0) AS chance
    FROM cells GROUP BY run_a, run_b
), indexes AS (
    SELECT a.run_id AS run_a, b.run_id AS run_b,
        coalesce((in_both - chance) / nullif((in_a + in_b) / 2 - chance, 0), 1) AS adjusted_rand
    FROM runs a JOIN runs b ON a.run_id < b.run_id
    LEFT JOIN sums ON sums.run_a = a.run_id AND sums.run_b = b.run_id
    WHERE (SELECT count(*) FROM runs) = 3
)
SELECT *, avg(adjusted_rand) OVER () AS stability, stability >= 0.8 AS stable FROM indexes

-- Stored readers by cluster.
SELECT *, users / sum(users) OVER () AS share, 200 * users < sum(users) OVER () AS too_small
FROM (SELECT cluster_id, count(*) AS users FROM prior_store WHERE cluster_id IS NOT NULL GROUP BY ALL)

-- The five greatest mean z-scores of each stored cluster.
SELECT cluster_id,
    (row_number() OVER (PARTITION BY cluster_id ORDER BY round(avg(z), 9) DESC, position))::INT AS rank,
    feature, avg(z) AS mean_z, count(*) AS users
FROM {{eligible_z_scores}}
WHERE cluster_id IS NOT NULL
GROUP BY cluster_id, feature, position
QUALIFY rank <= 5

-- Each stored reader's distance to each named centroid of the recent runs.
WITH readers AS (
    SELECT run_id, age, user_id, eligible, list(z ORDER BY position) AS z
    FROM {{run_z_scores}} GROUP BY ALL
)
SELECT run_id, age, user_id, eligible, cluster_id, persona_label,
    list_distance(z, centroids[cluster_id + 1]) AS distance,
    row_number() OVER (PARTITION BY run_id, user_id ORDER BY distance, cluster_id) = 1 AS is_nearest
FROM readers JOIN model_runs USING (run_id) JOIN {{name_personas}} USING (run_id)

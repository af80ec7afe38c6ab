-- Every stored reader's results under the approved run before the newest.
WITH nearest AS (FROM {{run_distances}} WHERE age = 2 AND is_nearest)
SELECT user_id, run_id, is_cold_start, if(is_cold_start, cold_label, persona_label) AS persona_label,
    if(is_cold_start, NULL, cluster_id)::SMALLINT AS cluster_id, algorithm AS algorithm_used,
    silhouette AS cluster_score, COLUMNS('propensity_score$')::DECIMAL(6, 4)
FROM nearest
JOIN model_runs USING (run_id)
JOIN {{cold_start_labels}} USING (user_id)
JOIN {{run_propensities}} USING (age, user_id)

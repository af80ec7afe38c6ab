-- Last week's store with fresh features; creation times and model columns are kept.
WITH fresh AS {{build_feature_store}}
SELECT *, 'unchanged' AS action FROM prior_store ANTI JOIN fresh USING (user_id)
UNION ALL
SELECT *, 'inserted' FROM fresh ANTI JOIN prior_store USING (user_id)
UNION ALL
SELECT fresh.* REPLACE (
    kept.created_at AS created_at, kept.persona_label AS persona_label, kept.cluster_id AS cluster_id,
    kept.algorithm_used AS algorithm_used, kept.cluster_score AS cluster_score,
    kept.last_updated AS last_updated,
    kept.subscription_propensity_score AS subscription_propensity_score,
    kept.churn_propensity_score AS churn_propensity_score,
    kept.commerce_propensity_score AS commerce_propensity_score,
    kept.soft_persona_scores AS soft_persona_scores, kept.cluster_top_features AS cluster_top_features
), 'updated'
FROM fresh JOIN prior_store kept USING (user_id)

-- The cache entry of each labelled reader.
SELECT 'persona:public:' || user_id AS cache_key, user_id,
    '{"user_id":' || to_json(user_id) || ',"persona_label":' || to_json(persona_label)
        || ',"cluster_id":' || coalesce(cluster_id::TEXT, 'null')
        || ',"subscription_propensity_score":' || coalesce(subscription_propensity_score::TEXT, 'null')
        || ',"churn_propensity_score":' || coalesce(churn_propensity_score::TEXT, 'null')
        || ',"commerce_propensity_score":' || coalesce(commerce_propensity_score::TEXT, 'null')
        || '}' AS payload,
    TIMESTAMP '2026-06-01' + INTERVAL 604800 SECOND AS expires_at
FROM prior_store
WHERE persona_label IS NOT NULL

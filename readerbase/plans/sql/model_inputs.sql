-- A row per stored reader and model feature: nulls as 0, heavy-tailed counts as logarithms.
WITH store AS (FROM prior_store)
SELECT user_id, total_sessions >= 5 AS eligible, cluster_id, feature, position,
    CASE WHEN feature IN ('total_sessions', 'total_pageviews', 'total_affiliate_clicks', 'total_comments')
        THEN ln(1 + value) ELSE coalesce(value, 0) END AS x
FROM (SELECT user_id, total_sessions, cluster_id, feature, position FROM store, {{model_features}})
LEFT JOIN {{feature_cells}} USING (user_id, feature, position)

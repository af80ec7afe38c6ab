-- The mean of each model feature of `store`, which the enclosing statement defines.
SELECT feature, coalesce(fsum(value) / (SELECT count(*) FROM store), 0) AS mean
FROM {{model_features}} LEFT JOIN {{feature_cells}} USING (feature)
GROUP BY feature

-- The share of each feature's variance that the stored clusters explain.
WITH fitted AS (
    SELECT *, avg(x) OVER (PARTITION BY feature, cluster_id) AS cluster_mean
    FROM {{model_inputs}} WHERE eligible AND cluster_id IS NOT NULL
), explained AS (
    SELECT feature, position, if(min(x) = max(x), 0, var_pop(cluster_mean) / var_pop(x)) AS importance
    FROM fitted GROUP BY ALL
)
SELECT feature, importance, (row_number() OVER (ORDER BY round(importance, 9) DESC, position))::INT AS rank
FROM explained

-- A z-score per clusterable reader and model feature, scaled over those readers.
SELECT user_id, cluster_id, feature, position,
    if(min(x) OVER everyone = max(x) OVER everyone, 0,
        (x - avg(x) OVER everyone) / stddev_pop(x) OVER everyone) AS z
FROM {{model_inputs}}
WHERE eligible
WINDOW everyone AS (PARTITION BY feature)

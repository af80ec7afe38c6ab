-- Each clusterable reader's nearest centroid in the recent runs, provided there are three.
SELECT run_id, age, user_id, cluster_id
FROM {{run_distances}}
WHERE eligible AND is_nearest AND (SELECT count(*) FROM {{recent_runs}}) = 3

-- Distances to the centroids of the newest approved run.
SELECT user_id, cluster_id, distance, is_nearest FROM {{run_distances}} WHERE age = 1

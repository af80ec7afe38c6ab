-- The silhouette of the stored clusters by brute force, for audiences of up to 50,000 readers.
WITH readers AS (
    SELECT user_id, cluster_id, list(z ORDER BY position) AS z
    FROM {{eligible_z_scores}} WHERE cluster_id IS NOT NULL GROUP BY ALL
), to_clusters AS (
    SELECT one.user_id, one.cluster_id = other.cluster_id AS own,
        avg(list_distance(one.z, other.z)) AS distance
    FROM readers one JOIN readers other ON one.user_id <> other.user_id
    GROUP BY one.user_id, one.cluster_id, other.cluster_id
), spans AS (
    SELECT min(distance) FILTER (own) AS a, min(distance) FILTER (NOT own) AS b
    FROM to_clusters GROUP BY user_id
), overall AS (
    SELECT avg(if(a IS NULL OR a + b = 0, 0, (b - a) / greatest(a, b))) FROM spans WHERE b IS NOT NULL
)
SELECT count(*) AS users, count(DISTINCT cluster_id) AS clusters, least(users, 50000) AS sample_size,
    (FROM overall) AS silhouette, ((FROM overall) >= 0.3) IS TRUE AS passed
FROM readers

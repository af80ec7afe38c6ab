-- The labels of the readers with too few sessions to cluster.
SELECT user_id, cold_label AS persona_label, priority FROM {{cold_start_labels}} WHERE is_cold_start

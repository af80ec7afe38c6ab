-- The answer to every id of every lookup request.
WITH asked AS (
    SELECT request_id, (generate_subscripts(user_ids, 1) - 1)::INT AS id_index, unnest(user_ids) AS user_id
    FROM user_requests WHERE request_type = 'lookup'
)
SELECT asked.*, coalesce(persona_label, cold_label, 'new_user') AS persona_label,
    labelled.persona_label IS NULL AS is_cold_start, COLUMNS('propensity_score$')
FROM asked
LEFT JOIN (FROM prior_store WHERE persona_label IS NOT NULL) labelled USING (user_id)
LEFT JOIN {{cold_start_labels}} USING (user_id)

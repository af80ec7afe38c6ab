-- The ten loyalists with the most sessions.
SELECT user_id, total_sessions, open_rate, total_billing_cycles, subscription_propensity_score,
    persona_label, (row_number() OVER (ORDER BY total_sessions DESC, user_id))::INT AS rank
FROM prior_store
WHERE persona_label = 'loyalist'
QUALIFY rank <= 10

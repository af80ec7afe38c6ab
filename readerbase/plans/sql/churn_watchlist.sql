-- Scored readers with an active subscription due within 30 days, by churn score.
SELECT user_id, persona_label, churn_propensity_score, min(next_billing_date) AS next_renewal,
    sum(amount)::DECIMAL(20, 2) AS amount_at_risk,
    row_number() OVER (ORDER BY churn_propensity_score DESC, user_id) AS rank
FROM prior_store JOIN {{current_subscriptions}} USING (user_id)
WHERE status = 'active' AND next_billing_date BETWEEN DATE '2026-06-01' AND DATE '2026-07-01'
    AND churn_propensity_score IS NOT NULL
GROUP BY user_id, persona_label, churn_propensity_score

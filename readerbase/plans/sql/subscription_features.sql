-- Each reader's maxima over their current subscriptions.
WITH standing AS (
    SELECT user_id, status = 'active' AS has_subscription,
        (amount * has_subscription::INT)::DECIMAL(10, 2) AS subscription_amount,
        billing_cycle_count AS total_billing_cycles,
        coalesce(date_diff('day', DATE '2026-06-01', next_billing_date), 0)::INT
            * (has_subscription OR status = 'past_due')::INT AS days_until_renewal
    FROM {{current_subscriptions}}
)
SELECT user_id, max(COLUMNS(* EXCLUDE user_id)) FROM standing GROUP BY user_id

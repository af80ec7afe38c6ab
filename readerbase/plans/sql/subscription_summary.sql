-- Current subscriptions by status and plan.
SELECT status, plan_id, count(*) AS subscriptions,
    avg(amount)::DECIMAL(24, 10)::DECIMAL(10, 2) AS avg_amount, min(amount) AS min_amount,
    max(amount) AS max_amount, round(avg(billing_cycle_count))::BIGINT AS avg_billing_cycles
FROM {{current_subscriptions}}
GROUP BY ALL

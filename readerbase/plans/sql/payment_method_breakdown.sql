-- Current subscriptions by payment method.
SELECT *, (100 * subscriptions / sum(subscriptions) OVER ())::DECIMAL(24, 10)::DECIMAL(4, 1) AS pct
FROM (SELECT payment_method, count(*) AS subscriptions FROM {{current_subscriptions}} GROUP BY ALL)

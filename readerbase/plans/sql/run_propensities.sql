-- Each stored reader's three scores under each recent run.
WITH traits AS (
    SELECT age, user_id, map_from_entries(list((feature, z))) AS z FROM {{run_z_scores}} GROUP BY ALL
), nearness AS (
    SELECT age, user_id,
        max(if(persona_label = 'subscription_focused', 1 / (1 + distance), 0)) AS to_subscribers,
        max(if(persona_label = 'high_value_shopper', 1 / (1 + distance), 0)) AS to_shoppers
    FROM {{run_distances}} GROUP BY ALL
), sums AS (
    SELECT age, user_id,
        0.30 * z['newsletter_count'] + 0.25 * z['open_rate'] - 0.25 * z['days_since_last_visit']
            + 0.20 * to_subscribers AS subscription_propensity_score,
        0.40 * z['days_since_last_visit'] + 0.30 * z['bounce_rate'] - 0.30 * z['total_billing_cycles']
            AS churn_propensity_score,
        0.35 * z['ratio_shopping'] + 0.30 * z['total_affiliate_clicks'] + 0.35 * to_shoppers
            AS commerce_propensity_score
    FROM traits JOIN nearness USING (age, user_id)
)
SELECT age, user_id, 1 / (1 + exp(-COLUMNS('_score$'))) FROM sums

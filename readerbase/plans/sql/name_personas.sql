-- The best naming rule that applies to each logged centroid.
WITH rules(precedence, label, lead_feature, supporting) AS (
    VALUES (1, 'sports_focused', 'ratio_sports', ['nl_sports_alerts']),
        (2, 'social_engager', 'total_comments', ['total_likes_given', 'total_shares']),
        (3, 'high_value_shopper', 'conversion_rate', ['avg_transaction_value', 'total_affiliate_clicks']),
        (4, 'loyalist', 'total_billing_cycles', ['account_age_days', 'open_rate']),
        (5, 'subscription_focused', 'newsletter_count', ['open_rate', 'click_through_rate']),
        (6, 'celebrity_entertainment', 'ratio_celebrity', ['ratio_entertainment', 'total_shares']),
        (7, 'low_engager', 'bounce_rate', ['days_since_last_visit']),
        (8, 'occasional_buyer', 'ratio_shopping', ['total_affiliate_clicks'])
), logged AS (
    SELECT run_id, (generate_subscripts(centroids, 1) - 1)::INT AS cluster_id, unnest(centroids) AS centroid
    FROM model_runs
), coordinates AS (
    SELECT run_id, cluster_id, feature, centroid[position] AS z,
        row_number() OVER (PARTITION BY run_id, cluster_id ORDER BY z DESC, position) AS standing
    FROM logged, {{model_features}}
), winners AS (
    SELECT run_id, cluster_id, label, head.z + avg(helper.z) / 2 AS rule_score
    FROM coordinates head
    JOIN rules ON head.feature = lead_feature
    JOIN coordinates helper USING (run_id, cluster_id)
    WHERE head.z > 0 AND head.standing <= 5 AND list_contains(supporting, helper.feature)
    GROUP BY run_id, cluster_id, label, precedence, head.z
    QUALIFY row_number() OVER (
        PARTITION BY run_id, cluster_id ORDER BY round(rule_score, 9) DESC, precedence
    ) = 1
)
SELECT run_id, cluster_id, coalesce(label, 'casual_reader') AS persona_label, rule_score
FROM logged LEFT JOIN winners USING (run_id, cluster_id)

-- Mean scores and behaviours by stored persona.
SELECT persona_label, count(*) AS users,
    avg(subscription_propensity_score)::DECIMAL(24, 12)::DECIMAL(6, 3) AS avg_sub,
    avg(churn_propensity_score)::DECIMAL(24, 12)::DECIMAL(6, 3) AS avg_churn,
    avg(commerce_propensity_score)::DECIMAL(24, 12)::DECIMAL(6, 3) AS avg_commerce,
    avg(ratio_sports)::DECIMAL(24, 12)::DECIMAL(5, 3) AS avg_ratio_sports,
    avg(ratio_celebrity)::DECIMAL(24, 12)::DECIMAL(5, 3) AS avg_ratio_celebrity,
    avg(total_comments)::DECIMAL(24, 10)::DECIMAL(11, 1) AS avg_comments,
    avg(conversion_rate)::DECIMAL(24, 12)::DECIMAL(5, 3) AS avg_conversion,
    avg(bounce_rate)::DECIMAL(24, 12)::DECIMAL(5, 3) AS avg_bounce
FROM prior_store
GROUP BY ALL

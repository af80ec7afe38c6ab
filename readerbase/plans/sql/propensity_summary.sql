-- The range and mean of the stored scores.
SELECT COLUMNS(*)::DECIMAL(24, 12)::DECIMAL(6, 3)
FROM (
    SELECT min(sub) AS sub_min, avg(sub) AS sub_avg, max(sub) AS sub_max,
        min(churn) AS churn_min, avg(churn) AS churn_avg, max(churn) AS churn_max,
        min(commerce) AS commerce_min, avg(commerce) AS commerce_avg, max(commerce) AS commerce_max
    FROM (SELECT COLUMNS('propensity_score$') FROM prior_store) scores(sub, churn, commerce)
)

-- Each month's subscribers by decile of the churn score of that time, and how many cancelled.
-- In a run's lists, bounce rate is 6th, days since the last visit 10th and billing cycles 22nd.
WITH cutoffs AS (
    SELECT cutoff, arg_max(scaler_mean, run_id) AS means, arg_max(scaler_std, run_id) AS stds
    FROM generate_series(TIMESTAMP '2025-06-01', TIMESTAMP '2026-05-01', INTERVAL 1 MONTH) t(cutoff)
    JOIN model_runs ON status = 'approved' AND started_at < cutoff
    GROUP BY cutoff
), states AS (
    SELECT cutoff, user_id, status, billing_cycle_count
    FROM cutoffs JOIN subscriptions ON created_at < cutoff
    QUALIFY row_number() OVER (PARTITION BY cutoff, subscription_id ORDER BY updated_at DESC) = 1
), subscribers AS (
    SELECT cutoff, user_id, max(billing_cycle_count) AS cycles
    FROM states GROUP BY cutoff, user_id HAVING bool_or(status = 'active')
), web AS (
    SELECT cutoff, user_id, cutoff::DATE - max(event_date) AS idle_days,
        count(DISTINCT session_id) AS sessions,
        count(DISTINCT session_id) FILTER (is_bounce) AS bounces
    FROM cutoffs JOIN web_events ON created_at < cutoff
    GROUP BY cutoff, user_id
), scored AS (
    SELECT cutoff, user_id,
        coalesce((20000 * bounces + sessions) // nullif(2 * sessions, 0), 0) / 10000 AS bounce_rate,
        1 / (1 + exp(-(
            0.4 * coalesce((coalesce(idle_days, 365) - means[10]) / nullif(stds[10], 0), 0)
            + 0.3 * coalesce((bounce_rate - means[6]) / nullif(stds[6], 0), 0)
            - 0.3 * coalesce((cycles - means[22]) / nullif(stds[22], 0), 0)
        ))) AS score,
        EXISTS (
            FROM subscriptions later
            WHERE later.user_id = subscribers.user_id AND canceled_at >= subscribers.cutoff
                AND canceled_at < subscribers.cutoff + INTERVAL 30 DAY
        ) AS cancels
    FROM subscribers JOIN cutoffs USING (cutoff) LEFT JOIN web USING (cutoff, user_id)
), ranked AS (
    SELECT *, avg(cancels::INT) OVER month AS overall,
        1 + 10 * (row_number() OVER (month ORDER BY round(score, 9) DESC, user_id) - 1)
            // count(*) OVER month AS decile
    FROM scored WINDOW month AS (PARTITION BY cutoff)
)
SELECT cutoff::DATE AS cutoff_date, decile::INT AS decile, count(*) AS subscribers,
    count(*) FILTER (cancels) AS churned, avg(score) AS mean_score,
    avg(cancels::INT) / nullif(any_value(overall), 0) AS lift
FROM ranked GROUP BY cutoff, decile

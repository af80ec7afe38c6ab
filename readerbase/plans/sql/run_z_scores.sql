-- A z-score per recent run, stored reader and model feature, under that run's scaler.
SELECT run_id, age, user_id, eligible, feature, position,
    coalesce((x - scaler_mean[position]) / nullif(scaler_std[position], 0), 0) AS z
FROM {{model_inputs}}, {{recent_runs}}

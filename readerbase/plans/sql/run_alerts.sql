-- Each run against the runs before it.
WITH compared AS (
    SELECT run.run_id, run.runtime_seconds,
        (arg_max(earlier.silhouette, earlier.run_id) - run.silhouette)::DECIMAL(7, 4) AS silhouette_drop,
        avg(earlier.runtime_seconds) AS mean_earlier_runtime
    FROM model_runs run LEFT JOIN model_runs earlier ON earlier.run_id < run.run_id
    GROUP BY run.run_id, run.runtime_seconds, run.silhouette
)
SELECT run_id, silhouette_drop, (silhouette_drop > 0.05) IS TRUE AS silhouette_alert,
    mean_earlier_runtime, (runtime_seconds > 2 * mean_earlier_runtime) IS TRUE AS runtime_alert
FROM compared

-- Feature means of the stored and of the freshly built store.
WITH moves AS (
    SELECT feature, stored.mean AS previous_mean, fresh.mean AS current_mean,
        (current_mean - previous_mean) / nullif(abs(previous_mean), 0) AS relative_change,
        if(previous_mean = 0, current_mean <> 0, abs(relative_change) > 0.2 + 1e-12) AS drifted
    FROM (WITH store AS (FROM prior_store) FROM {{feature_means}}) stored
    JOIN (WITH store AS {{build_feature_store}} FROM {{feature_means}}) fresh USING (feature)
)
SELECT *, (SELECT count(*) > 3 FROM moves WHERE drifted) AS alert FROM moves

-- The checks of the stored features, and their verdict.
WITH store AS (FROM prior_store),
sizes AS (
    SELECT (SELECT count(*) FROM store) AS stored, count(DISTINCT user_id) AS accounts
    FROM user_accounts
), targets(table_name, percent) AS (
    VALUES ('user_accounts', 100), ('prior_store', 100), ('newsletter', 100), ('subscriptions', 10),
        ('push_subscribers', 35), ('demographics', 70), ('identity_bridge', 95)
), gaps AS (
    SELECT feature, (SELECT stored FROM sizes) - count(value) AS missing
    FROM {{model_features}} LEFT JOIN {{feature_cells}} USING (feature) GROUP BY feature
), checks(check_name, subject, observed, expected, passed) AS (
    SELECT 'row_count', 'prior_store', stored::DOUBLE, accounts::DOUBLE, stored = accounts FROM sizes
    UNION ALL
    SELECT 'completeness', feature, 1 - missing / greatest(stored, 1), 0.95, 20 * missing <= stored
    FROM gaps, sizes
    UNION ALL
    SELECT 'coverage', table_name, row_count / nullif(accounts, 0), percent / 100,
        accounts > 0 AND abs(100 * row_count - percent * accounts) <= 2 * accounts
    FROM targets JOIN {{table_row_counts}} USING (table_name), sizes
)
FROM checks
UNION ALL SELECT 'verdict', 'all', count(*) FILTER (NOT passed), 0, bool_and(passed) FROM checks

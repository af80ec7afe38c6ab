-- The distinct keys of each table.
SELECT table_name, count(row_key) AS row_count
FROM {{delivered_rows}} LEFT JOIN {{current_keys}} USING (table_name) GROUP BY table_name
UNION ALL SELECT 'identity_bridge', count(*) FROM {{device_owners}}
UNION ALL SELECT 'prior_store', count(*) FROM prior_store

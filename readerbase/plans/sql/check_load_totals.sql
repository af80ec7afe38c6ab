-- Web volume against the audience's size, and missing user ids elsewhere.
WITH audience AS (SELECT count(DISTINCT user_id) * 95 // 100 AS on_web FROM user_accounts)
SELECT table_name, if(table_name = 'web_events', 'event_volume', 'null_user_id') AS check_name,
    count(row_key) FILTER (table_name = 'web_events' OR user_id IS NULL) AS observed,
    if(table_name = 'web_events', 5 * (FROM audience), 0) AS low,
    if(table_name = 'web_events', 500 * (FROM audience), 0) AS high,
    if(table_name = 'web_events',
        observed >= 5 * (FROM audience) AND observed <= 500 * (FROM audience), observed = 0) AS passed
FROM {{delivered_rows}} LEFT JOIN {{current_keys}} USING (table_name)
GROUP BY table_name

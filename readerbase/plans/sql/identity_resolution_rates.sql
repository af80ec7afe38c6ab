-- How the rows of each stitchable source came by their account.
WITH outcomes AS (
    SELECT 'web_events' AS table_name, resolution FROM {{stitch_web_events}}
    UNION ALL SELECT 'newsletter', resolution FROM {{refresh_newsletter}}
    UNION ALL SELECT 'demographics', resolution FROM {{refresh_demographics}}
    UNION ALL SELECT 'push_subscribers', resolution FROM {{merge_push_changes}}
    UNION ALL SELECT unnest(['web_events', 'newsletter', 'demographics', 'push_subscribers']), NULL
)
SELECT table_name, count(resolution) AS total_rows,
    count(*) FILTER (resolution = 'given') AS given_rows,
    count(*) FILTER (resolution = 'stitched') AS stitched_rows,
    total_rows - given_rows - stitched_rows AS unresolved_rows,
    (given_rows + stitched_rows) / nullif(total_rows, 0) AS resolved_share
FROM outcomes
GROUP BY table_name

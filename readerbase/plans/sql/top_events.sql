-- The ten most frequent event names.
SELECT dimension_value AS event_name, event_count, unique_users,
    (row_number() OVER (ORDER BY event_count DESC, dimension_value))::INT AS rank
FROM {{web_traffic_breakdown}}
WHERE dimension = 'event_name'
QUALIFY rank <= 10

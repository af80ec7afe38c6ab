-- The newest version of each push subscriber.
SELECT DISTINCT ON (subscriber_id) * FROM push_subscribers ORDER BY updated_at DESC

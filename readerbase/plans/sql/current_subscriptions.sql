-- The newest version of each subscription.
SELECT DISTINCT ON (subscription_id) * FROM subscriptions ORDER BY updated_at DESC

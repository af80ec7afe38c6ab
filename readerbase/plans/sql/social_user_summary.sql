-- How many readers have social events, and how many events they have.
SELECT count(*) AS social_users, round(avg(events))::BIGINT AS avg_events_per_user,
    max(events) AS max_events_per_user
FROM (SELECT count(DISTINCT engagement_id) AS events FROM social_events GROUP BY user_id)

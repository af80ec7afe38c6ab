-- Each pair of account and device, with how many pairs share its account and its device.
SELECT user_id, user_pseudo_id, count(*) OVER (PARTITION BY user_id) AS devices_of_user,
    count(*) OVER (PARTITION BY user_pseudo_id) AS users_of_device
FROM web_events
WHERE user_id IS NOT NULL
GROUP BY user_id, user_pseudo_id

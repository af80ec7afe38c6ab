-- Current push subscribers by platform.
WITH opt_ins AS {{current_push_subscribers}}
SELECT platform, count(*) AS subscribers,
    (100 * count(*) / (SELECT count(*) FROM opt_ins))::DECIMAL(24, 10)::DECIMAL(4, 1) AS pct,
    count(*) FILTER (push_is_active) AS active,
    avg(push_open_count)::DECIMAL(24, 10)::DECIMAL(11, 1) AS avg_push_open_count
FROM opt_ins
GROUP BY platform

-- Stored readers by band of bounce rate.
SELECT if(bounce_rate = 0, '0.00 (no bounce)',
        ['0.01-0.19 (low)', '0.20-0.39 (moderate)', '0.40-0.59 (average)', '0.60-0.79 (high)',
            '0.80-1.00 (very high)'][1 + least(greatest(floor(5 * bounce_rate), 0), 4)::INT]
    ) AS bounce_bucket,
    count(*) AS users,
    (100 * count(*) / (SELECT count(*) FROM prior_store))::DECIMAL(24, 10)::DECIMAL(4, 1) AS pct
FROM prior_store
GROUP BY 1

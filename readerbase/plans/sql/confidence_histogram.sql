-- Third-party matches by band of confidence.
SELECT ['0.90-1.00 (high)', '0.70-0.89 (above threshold)', 'below 0.70 (excluded from ML)']
        [1 + (match_confidence < 0.90)::INT + (match_confidence < 0.70)::INT] AS confidence_bucket,
    count(*) AS records,
    (100 * count(*) / (SELECT count(*) FROM demographics))::DECIMAL(24, 10)::DECIMAL(4, 1) AS pct
FROM demographics
GROUP BY 1

-- Third-party matches by age and income range.
SELECT age_range, income_range, count(*) AS users,
    (100 * count(*) / (SELECT count(*) FROM demographics))::DECIMAL(24, 10)::DECIMAL(4, 1) AS pct,
    count(*) FILTER (has_children) AS has_children_count
FROM demographics
GROUP BY 1, 2

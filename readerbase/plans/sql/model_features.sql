-- The 46 model features with their positions from 1, taken from the store's column order.
SELECT column_name AS feature, row_number() OVER () AS position
FROM (SELECT column_name FROM (DESCRIBE prior_store) LIMIT 50 OFFSET 4)
WHERE column_name NOT IN ('nl_breaking_news', 'nl_real_estate', 'nl_tech_news', 'nl_lifestyle_weekly')

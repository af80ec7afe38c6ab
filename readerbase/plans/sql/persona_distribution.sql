-- Stored readers by persona.
SELECT *, (100 * users / sum(users) OVER ())::DECIMAL(24, 10)::DECIMAL(4, 1) AS pct
FROM (SELECT persona_label, count(*) AS users FROM prior_store GROUP BY ALL)

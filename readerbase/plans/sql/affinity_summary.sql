-- The mean stored affinity to each section.
SELECT avg(COLUMNS('^ratio_(.*)'))::DECIMAL(24, 12)::DECIMAL(5, 3) AS 'avg_\1' FROM prior_store

-- The three scores under the newest approved run.
SELECT * EXCLUDE age FROM {{run_propensities}} WHERE age = 1

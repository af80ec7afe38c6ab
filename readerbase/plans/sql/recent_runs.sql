-- The three newest approved runs; `age` is 1 for the newest.
SELECT *, row_number() OVER (ORDER BY run_id DESC) AS age
FROM (FROM model_runs WHERE status = 'approved' ORDER BY run_id DESC LIMIT 3)

-- Per UTC day of the run log (exact repeats once): runs, failures, pair counts and the newest run's outcome.
WITH r AS (SELECT DISTINCT * FROM ingest_runs),
d AS (SELECT CAST(timezone('UTC', last_run_at) AS DATE) AS date, * FROM r)
SELECT date, count(*) AS runs, count(*) FILTER (WHERE NOT succeeded) AS failed_runs,
  CAST(coalesce(sum(rows_ok), 0) AS BIGINT) AS rows_ok, CAST(coalesce(sum(rows_failed), 0) AS BIGINT) AS rows_failed,
  arg_max(last_run_at, (last_run_at, run_id, NOT succeeded)) AS last_run_at,
  NOT arg_max(NOT succeeded, (last_run_at, run_id, NOT succeeded)) AS last_run_ok
FROM d GROUP BY date

-- Last recorded run at or before the reporting instant, else the newest snapshot as a success, else null and false.
WITH lr AS (
  SELECT last_run_at, NOT failed AS last_run_ok FROM (
    SELECT 1 AS prio, last_run_at, run_id, NOT succeeded AS failed FROM ingest_runs WHERE last_run_at <= TIMESTAMPTZ '2026-03-01 12:00:00+00'
    UNION ALL
    SELECT 0, max(queried_at), NULL, false FROM token_balances WHERE queried_at <= TIMESTAMPTZ '2026-03-01 12:00:00+00' HAVING max(queried_at) IS NOT NULL
  ) c
  ORDER BY prio DESC, last_run_at DESC, run_id DESC NULLS LAST, failed DESC LIMIT 1),
lr1 AS (SELECT (SELECT last_run_at FROM lr) AS last_run_at, coalesce((SELECT last_run_ok FROM lr), false) AS last_run_ok)
SELECT last_run_at, last_run_ok FROM lr1

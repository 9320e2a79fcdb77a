-- The status row after merging every recorded run into the backfilled status.
WITH c AS (
  SELECT last_run_at, 1 AS kind, run_id, NOT succeeded AS failed FROM ingest_runs
  UNION ALL
  SELECT max(queried_at), 0, NULL, false FROM token_balances HAVING max(queried_at) IS NOT NULL)
SELECT 1 AS id, last_run_at, NOT failed AS succeeded FROM c
ORDER BY last_run_at DESC, kind DESC, run_id DESC NULLS LAST, failed DESC LIMIT 1

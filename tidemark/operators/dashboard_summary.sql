-- Distinct wallets and symbols up to the reporting instant, last run and status (interval 1 hour).
WITH b AS (SELECT id, queried_at, lower(wallet) AS wallet, lower(token_address) AS token_address, symbol, decimals, raw_balance, balance, day_bucket, week_bucket FROM token_balances),
lr AS (
  SELECT last_run_at, NOT failed AS last_run_ok FROM (
    SELECT 1 AS prio, last_run_at, run_id, NOT succeeded AS failed FROM ingest_runs WHERE last_run_at <= TIMESTAMPTZ '2026-03-01 12:00:00+00'
    UNION ALL
    SELECT 0, max(queried_at), NULL, false FROM token_balances WHERE queried_at <= TIMESTAMPTZ '2026-03-01 12:00:00+00' HAVING max(queried_at) IS NOT NULL
  ) c
  ORDER BY prio DESC, last_run_at DESC, run_id DESC NULLS LAST, failed DESC LIMIT 1),
lr1 AS (SELECT (SELECT last_run_at FROM lr) AS last_run_at, coalesce((SELECT last_run_ok FROM lr), false) AS last_run_ok),
counts AS (SELECT count(DISTINCT wallet) AS wallet_count, count(DISTINCT symbol) AS token_count FROM b WHERE queried_at <= TIMESTAMPTZ '2026-03-01 12:00:00+00')
SELECT CASE WHEN lr1.last_run_at IS NOT NULL
             AND (NOT lr1.last_run_ok OR TIMESTAMPTZ '2026-03-01 12:00:00+00' - lr1.last_run_at > INTERVAL 2 HOUR)
            THEN 'degraded' ELSE 'ok' END AS status,
  lr1.last_run_at, lr1.last_run_ok, counts.wallet_count, counts.token_count
FROM counts, lr1

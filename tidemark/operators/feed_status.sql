-- Per series: newest sample up to the reporting instant; degraded if the last run failed or silent over 2 hours.
WITH b AS (SELECT id, queried_at, lower(wallet) AS wallet, lower(token_address) AS token_address, symbol, decimals, raw_balance, balance, day_bucket, week_bucket FROM token_balances),
lr AS (
  SELECT last_run_at, NOT failed AS last_run_ok FROM (
    SELECT 1 AS prio, last_run_at, run_id, NOT succeeded AS failed FROM ingest_runs WHERE last_run_at <= TIMESTAMPTZ '2026-03-01 12:00:00+00'
    UNION ALL
    SELECT 0, max(queried_at), NULL, false FROM token_balances WHERE queried_at <= TIMESTAMPTZ '2026-03-01 12:00:00+00' HAVING max(queried_at) IS NOT NULL
  ) c
  ORDER BY prio DESC, last_run_at DESC, run_id DESC NULLS LAST, failed DESC LIMIT 1),
lr1 AS (SELECT (SELECT last_run_at FROM lr) AS last_run_at, coalesce((SELECT last_run_ok FROM lr), false) AS last_run_ok),
s AS (SELECT wallet, symbol, max(queried_at) AS last_seen FROM b WHERE queried_at <= TIMESTAMPTZ '2026-03-01 12:00:00+00' GROUP BY wallet, symbol)
SELECT s.wallet, s.symbol, s.last_seen,
  CASE WHEN NOT lr1.last_run_ok OR TIMESTAMPTZ '2026-03-01 12:00:00+00' - s.last_seen > INTERVAL 2 HOUR THEN 'degraded' ELSE 'ok' END AS status
FROM s, lr1

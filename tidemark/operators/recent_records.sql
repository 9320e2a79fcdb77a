-- All rows in the hour up to the reporting instant.
WITH b AS (SELECT id, queried_at, lower(wallet) AS wallet, lower(token_address) AS token_address, symbol, decimals, raw_balance, balance, day_bucket, week_bucket FROM token_balances)
SELECT id, queried_at, wallet, symbol, balance FROM b
WHERE queried_at >= TIMESTAMPTZ '2026-03-01 12:00:00+00' - INTERVAL 1 HOUR AND queried_at <= TIMESTAMPTZ '2026-03-01 12:00:00+00'
ORDER BY queried_at DESC, id DESC

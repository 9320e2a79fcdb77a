-- Rows at or after 30 days before the reporting instant (newer rows kept).
SELECT id, queried_at, lower(wallet) AS wallet, lower(token_address) AS token_address, symbol, decimals,
  raw_balance, balance, day_bucket, week_bucket
FROM token_balances WHERE queried_at >= TIMESTAMPTZ '2026-03-01 12:00:00+00' - INTERVAL 30 DAY

-- Every row in one hour of 2026-01-28.
WITH b AS (SELECT id, queried_at, lower(wallet) AS wallet, lower(token_address) AS token_address, symbol, decimals, raw_balance, balance, day_bucket, week_bucket FROM token_balances)
SELECT id, wallet, symbol, balance, queried_at FROM b
WHERE queried_at >= TIMESTAMPTZ '2026-01-28 14:00:00+00' AND queried_at < TIMESTAMPTZ '2026-01-28 15:00:00+00'
ORDER BY symbol, queried_at, id

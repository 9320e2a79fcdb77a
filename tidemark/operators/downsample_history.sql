-- Rows since 2026-01-30 12:00, and of older days the newest row of each wallet, contract and symbol.
WITH b AS (SELECT id, queried_at, lower(wallet) AS wallet, lower(token_address) AS token_address, symbol, decimals, raw_balance, balance, day_bucket, week_bucket FROM token_balances)
SELECT * FROM b
QUALIFY queried_at >= TIMESTAMP '2026-01-30 12:00:00'
  OR row_number() OVER (PARTITION BY wallet, token_address, symbol, day_bucket ORDER BY queried_at DESC, id DESC) = 1

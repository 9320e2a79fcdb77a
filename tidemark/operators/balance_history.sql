-- The 100 newest rows, no filters.
WITH b AS (SELECT id, queried_at, lower(wallet) AS wallet, lower(token_address) AS token_address, symbol, decimals, raw_balance, balance, day_bucket, week_bucket FROM token_balances)
SELECT id, queried_at, wallet, token_address, symbol, decimals, balance
FROM b ORDER BY queried_at DESC, id DESC LIMIT 100

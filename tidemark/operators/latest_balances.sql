-- Newest row of every wallet and symbol.
WITH b AS (SELECT id, queried_at, lower(wallet) AS wallet, lower(token_address) AS token_address, symbol, decimals, raw_balance, balance, day_bucket, week_bucket FROM token_balances)
SELECT DISTINCT ON (wallet, symbol) wallet, symbol, token_address, balance, queried_at
FROM b ORDER BY wallet, symbol, queried_at DESC, id DESC

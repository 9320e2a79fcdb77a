-- Newest row of every wallet and token contract.
WITH b AS (SELECT id, queried_at, lower(wallet) AS wallet, lower(token_address) AS token_address, symbol, decimals, raw_balance, balance, day_bucket, week_bucket FROM token_balances)
SELECT DISTINCT ON (wallet, token_address) wallet, token_address, symbol, balance, queried_at
FROM b ORDER BY wallet, token_address, queried_at DESC, id DESC

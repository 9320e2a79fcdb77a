-- Newest row of the wallet and token of the most recently stored row (greatest id).
WITH b AS (SELECT id, queried_at, lower(wallet) AS wallet, lower(token_address) AS token_address, symbol, decimals, raw_balance, balance, day_bucket, week_bucket FROM token_balances),
pick AS (SELECT wallet, token_address FROM b ORDER BY id DESC LIMIT 1)
SELECT queried_at, balance, symbol FROM b
WHERE wallet = (SELECT wallet FROM pick) AND token_address = (SELECT token_address FROM pick)
ORDER BY queried_at DESC, id DESC LIMIT 1

-- Last row of each wallet, symbol and UTC day.
WITH b AS (SELECT id, queried_at, lower(wallet) AS wallet, lower(token_address) AS token_address, symbol, decimals, raw_balance, balance, day_bucket, week_bucket FROM token_balances)
SELECT DISTINCT ON (wallet, symbol, day_bucket)
  day_bucket AS day, wallet, token_address, symbol, decimals, balance, queried_at
FROM b
ORDER BY wallet, symbol, day_bucket, queried_at DESC, id DESC

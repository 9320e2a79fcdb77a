-- Last row of each wallet, symbol and UTC week (Monday).
WITH b AS (SELECT id, queried_at, lower(wallet) AS wallet, lower(token_address) AS token_address, symbol, decimals, raw_balance, balance, day_bucket, week_bucket FROM token_balances)
SELECT DISTINCT ON (wallet, symbol, week_bucket)
  week_bucket AS week, wallet, token_address, symbol, decimals, balance, queried_at
FROM b
ORDER BY wallet, symbol, week_bucket, queried_at DESC, id DESC

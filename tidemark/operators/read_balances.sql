-- The snapshot table with lower-case addresses.
SELECT id, queried_at, lower(wallet) AS wallet, lower(token_address) AS token_address, symbol, decimals,
  raw_balance, balance, day_bucket, week_bucket FROM token_balances

-- Per token over the last hour, each wallet's newest row counted once.
WITH b AS (SELECT id, queried_at, lower(wallet) AS wallet, lower(token_address) AS token_address, symbol, decimals, raw_balance, balance, day_bucket, week_bucket FROM token_balances),
h AS (SELECT DISTINCT ON (wallet, token_address) * FROM b
      WHERE queried_at >= TIMESTAMPTZ '2026-03-01 12:00:00+00' - INTERVAL 1 HOUR AND queried_at <= TIMESTAMPTZ '2026-03-01 12:00:00+00'
      ORDER BY wallet, token_address, queried_at DESC, id DESC)
SELECT token_address, arg_max(symbol, (queried_at, id)) AS symbol,
  CAST(sum(balance) AS DECIMAL(38,18)) AS total_balance, count(DISTINCT wallet) AS wallet_count,
  max(queried_at) AS last_update
FROM h GROUP BY token_address

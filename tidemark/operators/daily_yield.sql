-- Change between the oldest and newest kept daily close (31 days).
WITH b AS (SELECT id, queried_at, lower(wallet) AS wallet, lower(token_address) AS token_address, symbol, decimals, raw_balance, balance, day_bucket, week_bucket FROM token_balances),
c AS (SELECT DISTINCT ON (wallet, symbol, day_bucket) day_bucket AS day, wallet, token_address, symbol, decimals, balance, queried_at FROM b ORDER BY wallet, symbol, day_bucket, queried_at DESC, id DESC),
buckets AS (SELECT wallet, day FROM (SELECT DISTINCT wallet, day FROM c) ORDER BY wallet, day DESC),
ranked AS (SELECT wallet, day, dense_rank() OVER (PARTITION BY wallet ORDER BY day DESC) AS r FROM buckets),
kept AS (SELECT c.* FROM c SEMI JOIN (SELECT wallet, day FROM ranked WHERE r <= 31) k ON c.wallet = k.wallet AND c.day = k.day),
e AS (SELECT wallet, symbol, count(*) AS n, min(day) AS from_date, max(day) AS last_day,
        arg_min(balance, day) AS start_balance, arg_max(balance, day) AS end_balance,
        arg_max(token_address, day) AS token_address
      FROM kept GROUP BY wallet, symbol)
SELECT wallet, symbol, token_address, from_date, last_day AS to_date, start_balance, end_balance,
  CAST(end_balance - start_balance AS DECIMAL(38,18)) AS change,
  CASE WHEN start_balance = 0 THEN 0.0 ELSE CAST(end_balance - start_balance AS DOUBLE) / CAST(start_balance AS DOUBLE) * 100 END AS change_percent
FROM e WHERE n >= 2

-- Each kept daily close against the previous kept close of its series (31 days).
WITH b AS (SELECT id, queried_at, lower(wallet) AS wallet, lower(token_address) AS token_address, symbol, decimals, raw_balance, balance, day_bucket, week_bucket FROM token_balances),
c AS (SELECT DISTINCT ON (wallet, symbol, day_bucket) day_bucket AS day, wallet, token_address, symbol, decimals, balance, queried_at FROM b ORDER BY wallet, symbol, day_bucket, queried_at DESC, id DESC),
buckets AS (SELECT wallet, day FROM (SELECT DISTINCT wallet, day FROM c) ORDER BY wallet, day DESC),
ranked AS (SELECT wallet, day, dense_rank() OVER (PARTITION BY wallet ORDER BY day DESC) AS r FROM buckets),
kept AS (SELECT c.* FROM c SEMI JOIN (SELECT wallet, day FROM ranked WHERE r <= 31) k ON c.wallet = k.wallet AND c.day = k.day),
p AS (SELECT *, balance AS cur, lag(balance) OVER (PARTITION BY wallet, symbol ORDER BY day) AS prev FROM kept),
m AS (SELECT *, CASE WHEN prev = 0 THEN NULL ELSE 1 + CAST(cur - prev AS DOUBLE) / CAST(prev AS DOUBLE) END AS factor FROM p WHERE prev IS NOT NULL)
SELECT wallet, symbol, token_address, day,
  cur AS current_balance, prev AS previous_balance,
  CAST(cur - prev AS DECIMAL(38,18)) AS change,
  CASE WHEN prev = 0 THEN 0.0 ELSE CAST(cur - prev AS DOUBLE) / CAST(prev AS DOUBLE) * 100 END AS change_percent,
  CASE WHEN factor IS NULL OR factor <= 0 THEN 0.0
       WHEN isfinite((pow(factor, 365.0) - 1) * 100) THEN (pow(factor, 365.0) - 1) * 100
       ELSE 0.0 END AS apy
FROM m

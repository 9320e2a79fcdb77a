-- Each kept weekly close against the previous kept weekly close of its series (8 weeks).
WITH b AS (SELECT id, queried_at, lower(wallet) AS wallet, lower(token_address) AS token_address, symbol, decimals, raw_balance, balance, day_bucket, week_bucket FROM token_balances),
c AS (SELECT DISTINCT ON (wallet, symbol, week_bucket) week_bucket AS day, wallet, token_address, symbol, decimals, balance, queried_at FROM b ORDER BY wallet, symbol, week_bucket, queried_at DESC, id DESC),
buckets AS (SELECT DISTINCT wallet, day FROM c),
ranked AS (SELECT wallet, day, dense_rank() OVER (PARTITION BY wallet ORDER BY day DESC) AS r FROM buckets),
kept AS (SELECT c.* FROM c SEMI JOIN (SELECT wallet, day FROM ranked WHERE r <= 8) k ON c.wallet = k.wallet AND c.day = k.day),
p AS (SELECT *, balance AS cur, lag(balance) OVER (PARTITION BY wallet, symbol ORDER BY day) AS prev,
        lag(day) OVER (PARTITION BY wallet, symbol ORDER BY day) AS prev_day FROM kept),
m AS (SELECT *, date_diff('day', prev_day, day) AS d,
        CASE WHEN prev = 0 THEN NULL ELSE 1 + CAST(cur - prev AS DOUBLE) / CAST(prev AS DOUBLE) END AS factor
      FROM p WHERE prev_day IS NOT NULL)
SELECT wallet, symbol, token_address, day AS week, prev_day AS previous_week,
  cur AS current_balance, prev AS previous_balance, CAST(cur - prev AS DECIMAL(38,18)) AS change,
  CASE WHEN prev = 0 THEN 0.0 ELSE CAST(cur - prev AS DOUBLE) / CAST(prev AS DOUBLE) * 100 END AS change_percent,
  CASE WHEN d > 0 THEN CAST(cur - prev AS DOUBLE) / d ELSE 0.0 END AS daily_avg_change,
  CASE WHEN factor IS NULL OR factor <= 0 OR d <= 0 THEN 0.0
       WHEN isfinite((pow(factor, 365.0 / d) - 1) * 100) THEN (pow(factor, 365.0 / d) - 1) * 100
       ELSE 0.0 END AS apy
FROM m

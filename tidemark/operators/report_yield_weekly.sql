-- Weekly report (2 weeks) as a period yield: previous to current balance, dated by week_start.
WITH r AS (
WITH b AS (SELECT id, queried_at, lower(wallet) AS wallet, lower(token_address) AS token_address, symbol, decimals, raw_balance, balance, day_bucket, week_bucket FROM token_balances),
c AS (SELECT DISTINCT ON (wallet, symbol, week_bucket) week_bucket AS day, wallet, token_address, symbol, decimals, balance, queried_at FROM b ORDER BY wallet, symbol, week_bucket, queried_at DESC, id DESC),
buckets AS (SELECT wallet, day FROM (SELECT DISTINCT wallet, day FROM c) ORDER BY wallet, day DESC),
ranked AS (SELECT wallet, day, dense_rank() OVER (PARTITION BY wallet ORDER BY day DESC) AS r FROM buckets),
kept AS (SELECT c.* FROM c SEMI JOIN (SELECT wallet, day FROM ranked WHERE r <= 2) k ON c.wallet = k.wallet AND c.day = k.day),
e AS (SELECT wallet, symbol, count(*) AS n, min(day) AS first_week, max(day) AS last_week,
        arg_min(balance, day) AS first_bal, arg_max(balance, day) AS cur,
        arg_max(token_address, day) AS token_address
      FROM kept GROUP BY wallet, symbol),
v AS (SELECT *, CASE WHEN n = 1 THEN CAST(0 AS DECIMAL(37,18)) ELSE first_bal END AS prev,
        date_diff('day', first_week, last_week) AS d FROM e),
w AS (SELECT *, CASE WHEN n = 1 THEN CAST(0 AS DECIMAL(38,18)) ELSE CAST(cur - prev AS DECIMAL(38,18)) END AS chg FROM v),
f AS (SELECT *, CASE WHEN prev = 0 OR d = 0 THEN NULL ELSE 1 + CAST(chg AS DOUBLE) / CAST(prev AS DOUBLE) END AS factor FROM w)
SELECT wallet, symbol, token_address, first_week AS week_start,
  CAST(last_week + INTERVAL 7 DAY AS DATE) AS week_end,
  cur AS current_balance, prev AS previous_balance, chg AS change,
  CASE WHEN prev = 0 THEN 0.0 ELSE CAST(chg AS DOUBLE) / CAST(prev AS DOUBLE) * 100 END AS change_percent,
  CASE WHEN d > 0 THEN CAST(chg AS DOUBLE) / d ELSE 0.0 END AS daily_avg_change,
  CASE WHEN factor IS NULL OR factor <= 0 THEN 0.0
       WHEN isfinite((pow(factor, 365.0 / d) - 1) * 100) THEN (pow(factor, 365.0 / d) - 1) * 100
       ELSE 0.0 END AS apy
FROM f
)
SELECT wallet, symbol, week_start AS from_date, week_start AS to_date,
  previous_balance AS start_balance, current_balance AS end_balance,
  CAST(current_balance - previous_balance AS DECIMAL(38,18)) AS change,
  CASE WHEN previous_balance = 0 THEN 0.0
       ELSE CAST(current_balance - previous_balance AS DOUBLE) / CAST(previous_balance AS DOUBLE) * 100 END AS change_percent
FROM r

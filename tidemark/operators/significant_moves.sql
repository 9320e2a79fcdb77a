-- Pairs whose newest balance of the last 2 hours differs by more than 10 % from the
-- newest balance between 26 and 23 hours ago (non-zero), percent rounded to 2 places.
WITH b AS (SELECT id, queried_at, lower(wallet) AS wallet, lower(token_address) AS token_address, symbol, decimals, raw_balance, balance, day_bucket, week_bucket FROM token_balances),
now_band AS (SELECT wallet, token_address, arg_max(symbol, (queried_at, id)) AS symbol,
                    arg_max(balance, (queried_at, id)) AS cur
             FROM b WHERE queried_at BETWEEN TIMESTAMPTZ '2026-03-01 12:00:00+00' - INTERVAL 2 HOUR AND TIMESTAMPTZ '2026-03-01 12:00:00+00'
             GROUP BY wallet, token_address),
day_band AS (SELECT wallet, token_address, arg_max(balance, (queried_at, id)) AS prev
             FROM b WHERE queried_at BETWEEN TIMESTAMPTZ '2026-03-01 12:00:00+00' - INTERVAL 26 HOUR AND TIMESTAMPTZ '2026-03-01 12:00:00+00' - INTERVAL 23 HOUR
             GROUP BY wallet, token_address)
SELECT n.wallet, n.token_address, n.symbol, n.cur AS current_balance, d.prev AS previous_balance,
  CAST(round((n.cur - d.prev) * 100 / d.prev, 2) AS DECIMAL(38,2)) AS change_percent
FROM now_band n JOIN day_band d ON n.wallet = d.wallet AND n.token_address = d.token_address
WHERE d.prev <> 0 AND abs(n.cur - d.prev) * 10 > abs(d.prev)
ORDER BY change_percent DESC, n.wallet, n.token_address

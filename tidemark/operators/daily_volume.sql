-- Rows and distinct wallets per UTC day over the 30 days up to the reporting instant.
WITH b AS (SELECT id, queried_at, lower(wallet) AS wallet, lower(token_address) AS token_address, symbol, decimals, raw_balance, balance, day_bucket, week_bucket FROM token_balances)
SELECT day_bucket AS date, count(*) AS records, count(DISTINCT wallet) AS unique_wallets
FROM b WHERE queried_at >= TIMESTAMPTZ '2026-03-01 12:00:00+00' - INTERVAL 30 DAY AND queried_at <= TIMESTAMPTZ '2026-03-01 12:00:00+00'
GROUP BY day_bucket ORDER BY date DESC

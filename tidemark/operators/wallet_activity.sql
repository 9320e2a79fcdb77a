-- Rows, first and last poll per wallet.
WITH b AS (SELECT id, queried_at, lower(wallet) AS wallet, lower(token_address) AS token_address, symbol, decimals, raw_balance, balance, day_bucket, week_bucket FROM token_balances)
SELECT wallet, count(*) AS total_records, min(queried_at) AS first_query, max(queried_at) AS last_query
FROM b GROUP BY wallet

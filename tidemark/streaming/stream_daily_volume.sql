-- Rows and distinct wallets per UTC day over the whole table.
SELECT day_bucket AS date, count(*) AS records, count(DISTINCT lower(wallet)) AS unique_wallets
FROM token_balances GROUP BY day_bucket

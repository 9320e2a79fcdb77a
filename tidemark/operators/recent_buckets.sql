-- Daily closes in each wallet's 7 newest non-empty days.
WITH b AS (SELECT id, queried_at, lower(wallet) AS wallet, lower(token_address) AS token_address, symbol, decimals, raw_balance, balance, day_bucket, week_bucket FROM token_balances),
c AS (SELECT DISTINCT ON (wallet, symbol, day_bucket) day_bucket AS day, wallet, token_address, symbol, decimals, balance, queried_at FROM b ORDER BY wallet, symbol, day_bucket, queried_at DESC, id DESC),
buckets AS (SELECT wallet, day FROM (SELECT DISTINCT wallet, day FROM c) ORDER BY wallet, day DESC),
ranked AS (SELECT wallet, day, dense_rank() OVER (PARTITION BY wallet ORDER BY day DESC) AS r FROM buckets),
kept AS (SELECT c.* FROM c SEMI JOIN (SELECT wallet, day FROM ranked WHERE r <= 7) k ON c.wallet = k.wallet AND c.day = k.day)
SELECT day, wallet, token_address, symbol, decimals, balance, queried_at FROM kept

-- Latest balance against the latest one at least 24 hours before the reporting instant.
WITH b AS (SELECT id, queried_at, lower(wallet) AS wallet, lower(token_address) AS token_address, symbol, decimals, raw_balance, balance, day_bucket, week_bucket FROM token_balances),
cur AS (SELECT DISTINCT ON (wallet, token_address) wallet, token_address, balance
        FROM b WHERE queried_at <= TIMESTAMPTZ '2026-03-01 12:00:00+00' ORDER BY wallet, token_address, queried_at DESC, id DESC),
ago AS (SELECT DISTINCT ON (wallet, token_address) wallet, token_address, balance
        FROM b WHERE queried_at <= TIMESTAMPTZ '2026-03-01 12:00:00+00' - INTERVAL 24 HOUR ORDER BY wallet, token_address, queried_at DESC, id DESC)
SELECT cur.wallet, cur.token_address, cur.balance AS balance_now, ago.balance AS balance_24h_ago,
  CAST(cur.balance - ago.balance AS DECIMAL(38,18)) AS difference
FROM cur JOIN ago USING (wallet, token_address)

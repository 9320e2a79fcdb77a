SELECT DISTINCT ON (wallet, symbol) wallet, symbol, lower(token_address) AS token_address, balance, queried_at
FROM token_balances
WHERE queried_at <= TIMESTAMP '2026-01-01 00:00:00'
ORDER BY wallet, symbol, queried_at DESC, id DESC

-- The newest snapshot of the same pair at least 24 hours older.
SELECT s.id, s.wallet, lower(s.token_address) AS token_address, s.symbol, s.queried_at, s.balance,
       p.queried_at AS previous_at, p.balance AS previous_balance,
       (s.balance - p.balance)::DECIMAL(38, 18) AS change
FROM token_balances s
ASOF JOIN (
    SELECT DISTINCT ON (wallet, lower(token_address), queried_at)
           wallet, lower(token_address) AS token_address, queried_at, balance
    FROM token_balances ORDER BY wallet, lower(token_address), queried_at, id DESC
) p ON s.wallet = p.wallet AND lower(s.token_address) = p.token_address
   AND s.queried_at - INTERVAL 24 HOUR >= p.queried_at

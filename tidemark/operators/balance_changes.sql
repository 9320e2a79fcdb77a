-- Each balance that differs from the poll before in its series of wallet and contract.
WITH s AS (
  SELECT DISTINCT ON (1, 2, queried_at) lower(wallet) AS wallet, lower(token_address) AS token_address,
    queried_at, symbol, balance
  FROM token_balances ORDER BY 1, 2, queried_at, id DESC),
p AS (
  SELECT *, lag(queried_at) OVER w AS previous_at, lag(balance) OVER w AS previous_balance
  FROM s WINDOW w AS (PARTITION BY wallet, token_address ORDER BY queried_at))
SELECT wallet, token_address, symbol, previous_at, queried_at AS changed_at, previous_balance, balance,
  balance - previous_balance AS change
FROM p WHERE balance <> previous_balance

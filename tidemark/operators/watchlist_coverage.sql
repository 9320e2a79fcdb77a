-- Configured pairs and pairs stored by 2026-03-01 12:00, with the last snapshot of each.
WITH w AS (
  SELECT DISTINCT '0x' || lower(right(trim(wallet, E' \t\n\r'), 40)) AS wallet FROM watch_wallets
  WHERE regexp_full_match(trim(wallet, E' \t\n\r'), '(0[xX])?[0-9a-fA-F]{40}')),
t AS (
  SELECT '0x' || lower(right(trim(address, E' \t\n\r'), 40)) AS token_address, label, fallback_decimals FROM watch_tokens
  WHERE regexp_full_match(trim(address, E' \t\n\r'), '(0[xX])?[0-9a-fA-F]{40}')
    AND label IS NOT NULL AND length(label) BETWEEN 1 AND 100
    AND fallback_decimals IS NOT NULL AND fallback_decimals BETWEEN 0 AND 255),
tt AS (SELECT DISTINCT ON (token_address) * FROM t ORDER BY token_address, label, fallback_decimals),
s AS (
  SELECT lower(wallet) AS wallet, lower(token_address) AS token_address, max(queried_at) AS last_seen
  FROM token_balances WHERE queried_at <= TIMESTAMP '2026-03-01 12:00:00' GROUP BY 1, 2),
l AS (SELECT w.wallet, tt.token_address, true AS listed FROM w CROSS JOIN tt)
SELECT wallet, token_address, coalesce(listed, false) AS listed, last_seen FROM l FULL JOIN s USING (wallet, token_address)

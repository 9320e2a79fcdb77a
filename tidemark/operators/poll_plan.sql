-- Every valid wallet with every valid token (label and decimals of the smallest valid entry per address).
WITH w AS (
  SELECT DISTINCT '0x' || lower(right(trim(wallet, E' \t\n\r'), 40)) AS wallet FROM watch_wallets
  WHERE regexp_full_match(trim(wallet, E' \t\n\r'), '(0[xX])?[0-9a-fA-F]{40}')),
t AS (
  SELECT '0x' || lower(right(trim(address, E' \t\n\r'), 40)) AS token_address, label, fallback_decimals FROM watch_tokens
  WHERE regexp_full_match(trim(address, E' \t\n\r'), '(0[xX])?[0-9a-fA-F]{40}')
    AND label IS NOT NULL AND length(label) BETWEEN 1 AND 100
    AND fallback_decimals IS NOT NULL AND fallback_decimals BETWEEN 0 AND 255),
tt AS (SELECT DISTINCT ON (token_address) * FROM t ORDER BY token_address, label, fallback_decimals)
SELECT w.wallet, tt.token_address, tt.label, tt.fallback_decimals FROM w CROSS JOIN tt

-- Configured wallets with their canonical address, or null.
SELECT wallet AS value,
  CASE WHEN regexp_full_match(trim(wallet, E' \t\n\r'), '(0[xX])?[0-9a-fA-F]{40}')
       THEN '0x' || lower(right(trim(wallet, E' \t\n\r'), 40)) END AS address
FROM watch_wallets

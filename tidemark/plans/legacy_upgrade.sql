-- Legacy rows whose balance text is a plain or exponent-form number that fits decimal(37,18)
-- without rounding, upgraded: trimmed lower-case wallet, lower-case token, UTC buckets.
SELECT id, queried_at, lower(trim(wallet)) AS wallet, lower(token_address) AS token_address,
  symbol, decimals, raw_balance, CAST(balance AS DECIMAL(37,18)) AS balance,
  CAST(timezone('UTC', queried_at) AS DATE) AS day_bucket,
  CAST(date_trunc('week', CAST(timezone('UTC', queried_at) AS DATE)) AS DATE) AS week_bucket
FROM legacy_balances
WHERE regexp_full_match(balance, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
  AND TRY_CAST(balance AS DECIMAL(37,18)) IS NOT NULL
  AND NOT regexp_matches(balance, '[.][0-9]{18}[0-9]*[1-9]')

-- Wallets and tokens with canonical address and sorted rejection reasons.
WITH w AS (
  SELECT 'wallet' AS source, wallet AS value,
    CASE WHEN regexp_full_match(trim(wallet, E' \t\n\r'), '(0[xX])?[0-9a-fA-F]{40}')
         THEN '0x' || lower(right(trim(wallet, E' \t\n\r'), 40)) END AS address,
    CAST(NULL AS VARCHAR) AS label, CAST(NULL AS SMALLINT) AS fallback_decimals
  FROM watch_wallets),
t AS (
  SELECT 'token' AS source, address AS value,
    CASE WHEN regexp_full_match(trim(address, E' \t\n\r'), '(0[xX])?[0-9a-fA-F]{40}')
         THEN '0x' || lower(right(trim(address, E' \t\n\r'), 40)) END AS address,
    label, fallback_decimals
  FROM watch_tokens),
r AS (
  SELECT *, list_sort(list_filter([
      CASE WHEN address IS NULL THEN 'bad_address' END,
      CASE WHEN source = 'token' AND (label IS NULL OR length(label) NOT BETWEEN 1 AND 100) THEN 'bad_label' END,
      CASE WHEN source = 'token' AND (fallback_decimals IS NULL OR fallback_decimals NOT BETWEEN 0 AND 255) THEN 'bad_decimals' END
    ], lambda x: x IS NOT NULL)) AS reasons
  FROM (SELECT * FROM w UNION ALL SELECT * FROM t))
SELECT source, value, address, label, fallback_decimals, len(reasons) = 0 AS valid, reasons FROM r

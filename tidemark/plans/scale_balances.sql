-- raw_balance / 10^decimals exactly as decimal(37,18); null when not digits or not exactly representable.
WITH s AS (
  SELECT id, raw_balance, decimals,
    regexp_full_match(raw_balance, '[0-9]+') AS digits_only,
    ltrim(raw_balance, '0') AS sig
  FROM legacy_balances),
f AS (
  SELECT *, length(sig) - length(rtrim(sig, '0')) AS trailing_zeros,
    CASE WHEN length(raw_balance) < decimals + 1 THEN lpad(raw_balance, decimals + 1, '0') ELSE raw_balance END AS padded
  FROM s),
v AS (
  SELECT id, raw_balance, decimals,
    CASE WHEN digits_only AND (sig = '' OR (length(sig) - decimals <= 19 AND decimals - trailing_zeros <= 18))
         THEN TRY_CAST(CASE WHEN decimals = 0 THEN padded
                            ELSE left(padded, length(padded) - decimals) || '.' || right(padded, decimals) END
                       AS DECIMAL(37,18)) END AS balance
  FROM f)
SELECT id, raw_balance, decimals, balance, balance IS NOT NULL AS ok FROM v

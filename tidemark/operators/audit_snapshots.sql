-- One row for each rule that a stored snapshot breaks.
WITH t AS (
  SELECT *, CAST(timezone('UTC', queried_at) AS DATE) AS day,
    lpad(raw_balance, greatest(length(raw_balance), decimals + 1)::INTEGER, '0') AS digits,
    count(*) OVER k AS n_before, min(balance) OVER a AS low, max(balance) OVER a AS high
  FROM token_balances
  WINDOW k AS (PARTITION BY lower(wallet), lower(token_address), queried_at, balance ORDER BY id
               RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
         a AS (PARTITION BY lower(wallet), lower(token_address), queried_at))
SELECT id, 'bad_wallet' AS problem FROM t WHERE NOT regexp_full_match(wallet, '0x[0-9a-f]{40}')
UNION ALL SELECT id, 'bad_balance' FROM t
  WHERE NOT regexp_full_match(raw_balance, '[0-9]+') OR decimals NOT BETWEEN 0 AND 255
    OR TRY_CAST(left(digits, length(digits) - decimals) || '.' || right(digits, decimals) || '0' AS DECIMAL(37,18)) IS DISTINCT FROM balance
UNION ALL SELECT id, 'bad_day' FROM t WHERE day_bucket <> day
UNION ALL SELECT id, 'bad_week' FROM t WHERE week_bucket <> CAST(date_trunc('week', day) AS DATE)
UNION ALL SELECT id, 'repeat' FROM t WHERE n_before > 0
UNION ALL SELECT id, 'conflict' FROM t WHERE low <> high

-- UTC day and Monday of the UTC week of every legacy row.
SELECT id, queried_at,
  CAST(timezone('UTC', queried_at) AS DATE) AS day_bucket,
  CAST(date_trunc('week', CAST(timezone('UTC', queried_at) AS DATE)) AS DATE) AS week_bucket
FROM legacy_balances

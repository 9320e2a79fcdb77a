-- Every hourly slot of every series from its first filled slot up to the last slot whose start + 2 minutes
-- precedes the reporting instant; empty ones grouped into runs of consecutive slots.
WITH b AS (SELECT id, queried_at, lower(wallet) AS wallet, lower(token_address) AS token_address, symbol, decimals, raw_balance, balance, day_bucket, week_bucket FROM token_balances),
filled AS (SELECT DISTINCT wallet, symbol, CAST(floor(epoch_us(queried_at) / 3600000000) AS BIGINT) AS slot
           FROM b WHERE queried_at <= TIMESTAMPTZ '2026-03-01 12:00:00+00'),
lim AS (SELECT CAST(ceil((epoch_us(TIMESTAMPTZ '2026-03-01 12:00:00+00') - 120000000) / 3600000000.0) AS BIGINT) - 1 AS last_slot),
firsts AS (SELECT wallet, symbol, min(slot) AS first_slot FROM filled GROUP BY wallet, symbol),
every_slot AS (SELECT f.wallet, f.symbol, s.slot FROM firsts f, lim,
               LATERAL (SELECT unnest(range(f.first_slot + 1, lim.last_slot + 1)) AS slot) s),
missed AS (SELECT e.* FROM every_slot e ANTI JOIN filled USING (wallet, symbol, slot)),
grouped AS (SELECT *, slot - row_number() OVER (PARTITION BY wallet, symbol ORDER BY slot) AS grp FROM missed)
SELECT wallet, symbol,
  make_timestamptz(min(slot) * 3600000000) AS first_missed,
  make_timestamptz(max(slot) * 3600000000) AS last_missed,
  count(*) AS missed_count
FROM grouped GROUP BY wallet, symbol, grp

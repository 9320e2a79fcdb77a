-- Supplied minus borrowed per wallet, market and day, each by its last close so far.
WITH m(market, supplied, borrowed) AS (
  VALUES ('GLDN', 'aGLDN', 'dGLDN'), ('MOSS', 'aMOSS', 'dMOSS'), ('KRILL', 'aKRILL', NULL)),
c AS (
  SELECT DISTINCT ON (1, symbol, day_bucket) lower(wallet) AS wallet, symbol, day_bucket AS day, balance
  FROM token_balances ORDER BY 1, symbol, day_bucket, queried_at DESC, id DESC),
d AS (SELECT DISTINCT c.wallet, m.market, c.day, m.supplied, m.borrowed FROM c JOIN m ON c.symbol IN (m.supplied, m.borrowed)),
p AS (
  SELECT d.wallet, d.market, d.day,
    coalesce((SELECT max_by(c.balance, c.day) FROM c WHERE c.wallet = d.wallet AND c.symbol = d.supplied AND c.day <= d.day), 0) AS supplied,
    coalesce((SELECT max_by(c.balance, c.day) FROM c WHERE c.wallet = d.wallet AND c.symbol = d.borrowed AND c.day <= d.day), 0) AS borrowed
  FROM d)
SELECT *, supplied - borrowed AS net FROM p

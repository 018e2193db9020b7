-- Per priced symbol: bars, feature rows, samples and samples per split.
WITH bars AS (
  SELECT DISTINCT d.ticker_id, t.symbol, d.price_date, CAST(d.close_price AS DOUBLE) AS close, d.volume
  FROM daily_prices d JOIN tickers t ON t.id = d.ticker_id
),
cal AS (
  SELECT price_date, lag(price_date) OVER (ORDER BY price_date) AS prev
  FROM (SELECT DISTINCT price_date FROM bars) c
),
ret AS (
  SELECT b.ticker_id, b.symbol, b.price_date, ln(b.close / p.close) AS r, b.volume
  FROM bars b
  JOIN cal c ON c.price_date = b.price_date
  JOIN bars p ON p.ticker_id = b.ticker_id AND p.price_date = c.prev
  WHERE b.close > 0 AND p.close > 0
),
roll AS (
  SELECT *, stddev_samp(r) OVER w5 AS v, count(r) OVER w5 AS n5
  FROM ret WINDOW w5 AS (PARTITION BY ticker_id ORDER BY price_date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
),
f0 AS (SELECT *, CASE WHEN volume IS NOT NULL THEN ln(volume + 1) END AS lv FROM roll WHERE n5 = 5),
feat AS (
  SELECT ticker_id, symbol, price_date, r AS log_return, v AS rolling_vol,
         CASE WHEN lv IS NOT NULL AND count(lv) OVER s >= 2 AND stddev_samp(lv) OVER s <> 0
              THEN (lv - avg(lv) OVER s) / stddev_samp(lv) OVER s END AS volume_z
  FROM f0 WINDOW s AS (PARTITION BY ticker_id)
),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY ticker_id ORDER BY price_date) - 1 AS i FROM feat
),
samples AS (
  SELECT a.ticker_id, a.symbol, a.price_date, a.i, abs(b.log_return) AS y
  FROM numbered a JOIN numbered b ON b.ticker_id = a.ticker_id AND b.i = a.i + 1
  WHERE a.i >= 20
),
sn AS (
  SELECT *, row_number() OVER (PARTITION BY ticker_id ORDER BY price_date) AS rn,
         count(*) OVER (PARTITION BY ticker_id) AS n
  FROM samples
),
sk AS (SELECT *, floor(CAST(n AS DOUBLE) * CAST(0.85 AS DOUBLE)) AS k FROM sn),
split AS (
  SELECT ticker_id, symbol, price_date, i, y,
         CASE WHEN rn > k THEN 'test'
              WHEN rn > floor(k * CAST(0.85 AS DOUBLE)) THEN 'validation'
              ELSE 'train' END AS split,
         CASE WHEN rn > k THEN 'test' ELSE 'train' END AS split2
  FROM sk
),
nb AS (SELECT symbol, count(*) AS n_bars FROM daily_prices d JOIN tickers t ON t.id = d.ticker_id GROUP BY symbol),
nf AS (SELECT symbol, count(*) AS n_features FROM feat GROUP BY symbol),
ns AS (SELECT symbol, count(*) AS n_samples, count(*) FILTER (WHERE split = 'train') AS n_train,
              count(*) FILTER (WHERE split = 'validation') AS n_validation,
              count(*) FILTER (WHERE split = 'test') AS n_test FROM split GROUP BY symbol)
SELECT nb.symbol, nb.n_bars, coalesce(n_features, 0) AS n_features, coalesce(n_samples, 0) AS n_samples,
       coalesce(n_train, 0) AS n_train, coalesce(n_validation, 0) AS n_validation, coalesce(n_test, 0) AS n_test
FROM nb LEFT JOIN nf USING (symbol) LEFT JOIN ns USING (symbol)

-- Log return, 5-row rolling volatility and volume z-score per symbol and date.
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
)
SELECT symbol, price_date, log_return, rolling_vol, volume_z FROM feat

-- Each stored forecast with the first own return on or after its date.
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
fc AS (SELECT f.id, t.symbol, f.forecast_date, CAST(f.predicted_volatility AS DOUBLE) AS predicted
       FROM volatility_forecasts f JOIN tickers t ON t.id = f.ticker_id),
m AS (SELECT fc.*, (SELECT min(price_date) FROM ret WHERE ret.symbol = fc.symbol AND ret.price_date >= fc.forecast_date) AS realized_date FROM fc)
SELECT m.id, m.symbol, m.forecast_date, m.realized_date, m.predicted, abs(ret.r) AS realized, m.predicted - abs(ret.r) AS error
FROM m JOIN ret ON ret.symbol = m.symbol AND ret.price_date = m.realized_date

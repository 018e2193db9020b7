-- Dates on which every priced symbol has a return against the previous calendar date.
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
complete AS (
  SELECT price_date FROM ret GROUP BY price_date
  HAVING count(*) = (SELECT count(DISTINCT ticker_id) FROM bars)
)
SELECT price_date FROM complete

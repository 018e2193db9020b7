-- Calendar dates inside each symbol's history with no bar, a null close or a close <= 0.
WITH b AS (SELECT t.symbol, d.price_date, d.close_price FROM daily_prices d JOIN tickers t ON t.id = d.ticker_id),
cal AS (SELECT DISTINCT price_date FROM b),
span AS (SELECT symbol, min(price_date) AS lo, max(price_date) AS hi FROM b GROUP BY symbol)
SELECT s.symbol, c.price_date,
       CASE WHEN b.price_date IS NULL THEN 'no_bar' WHEN b.close_price IS NULL THEN 'null_close' ELSE 'bad_close' END AS reason
FROM span s JOIN cal c ON c.price_date BETWEEN s.lo AND s.hi
LEFT JOIN b ON b.symbol = s.symbol AND b.price_date = c.price_date
WHERE b.price_date IS NULL OR b.close_price IS NULL OR b.close_price <= 0

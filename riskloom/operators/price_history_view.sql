-- Average non-null close per symbol and day.
SELECT t.symbol, d.price_date, avg(CAST(d.close_price AS DOUBLE)) AS avg_close
FROM daily_prices d JOIN tickers t ON t.id = d.ticker_id GROUP BY t.symbol, d.price_date

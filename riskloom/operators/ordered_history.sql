-- Stored closes of registered tickers.
SELECT d.price_date, t.symbol, d.close_price FROM daily_prices d JOIN tickers t ON t.id = d.ticker_id

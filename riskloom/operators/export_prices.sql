-- Price extract rows.
SELECT t.symbol, d.price_date, d.open_price, d.high_price, d.low_price, d.close_price, d.volume
FROM daily_prices d JOIN tickers t ON t.id = d.ticker_id

-- Span and completeness of each registered ticker's stored history.
SELECT t.id, t.symbol, min(d.price_date) AS first_date, max(d.price_date) AS last_date,
       count(d.price_date) AS n_bars,
       count(*) FILTER (WHERE d.price_date IS NOT NULL AND d.close_price IS NULL) AS n_null_close,
       count(*) FILTER (WHERE d.price_date IS NOT NULL AND d.volume IS NULL) AS n_null_volume,
       count(*) FILTER (WHERE d.high_price < d.low_price) AS n_bad_range
FROM tickers t LEFT JOIN daily_prices d ON d.ticker_id = t.id GROUP BY t.id, t.symbol

-- Rows breaking each constraint rule of the stored tables.
SELECT 'tickers' AS table_name, 'null_symbol' AS rule, count(*) FILTER (WHERE symbol IS NULL) AS violations FROM tickers
UNION ALL SELECT 'tickers', 'duplicate_symbol', coalesce(sum(c), 0) FROM (SELECT count(*) AS c FROM tickers WHERE symbol IS NOT NULL GROUP BY symbol HAVING count(*) > 1)
UNION ALL SELECT 'tickers', 'symbol_too_long', count(*) FILTER (WHERE length(symbol) > 10) FROM tickers
UNION ALL SELECT 'tickers', 'name_too_long', count(*) FILTER (WHERE length(name) > 100) FROM tickers
UNION ALL SELECT 'daily_prices', 'duplicate_key', coalesce(sum(c), 0) FROM (SELECT count(*) AS c FROM daily_prices GROUP BY ticker_id, price_date HAVING count(*) > 1)
UNION ALL SELECT 'daily_prices', 'unknown_ticker', count(*) FROM daily_prices WHERE ticker_id NOT IN (SELECT id FROM tickers) OR ticker_id IS NULL
UNION ALL SELECT 'portfolio_holdings', 'unknown_ticker', count(*) FROM portfolio_holdings WHERE ticker_id NOT IN (SELECT id FROM tickers) OR ticker_id IS NULL
UNION ALL SELECT 'portfolio_holdings', 'duplicate_holding', coalesce(sum(c), 0) FROM (SELECT count(*) AS c FROM portfolio_holdings GROUP BY portfolio_id, ticker_id HAVING count(*) > 1)
UNION ALL SELECT 'portfolio_holdings', 'null_weight', count(*) FILTER (WHERE weight IS NULL) FROM portfolio_holdings
UNION ALL SELECT 'volatility_forecasts', 'unknown_ticker', count(*) FROM volatility_forecasts WHERE ticker_id NOT IN (SELECT id FROM tickers) OR ticker_id IS NULL
UNION ALL SELECT 'risk_metrics', 'null_calc_date', count(*) FILTER (WHERE calc_date IS NULL) FROM risk_metrics
UNION ALL SELECT 'bar_files', 'symbol_too_long', count(*) FILTER (WHERE length(regexp_replace(regexp_extract(path, '[^/]*$'), '\.csv$', '')) > 10) FROM bar_files

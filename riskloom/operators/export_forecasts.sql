-- Forecast extract rows.
SELECT t.symbol, f.forecast_date, f.predicted_volatility, f.horizon_days
FROM volatility_forecasts f JOIN tickers t ON t.id = f.ticker_id

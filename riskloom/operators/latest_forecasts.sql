-- Most recently created forecast per symbol and date (nulls oldest, ties to the greatest id).
SELECT symbol, forecast_date, id, predicted_volatility, n_runs FROM (
  SELECT t.symbol, f.forecast_date, f.id, f.predicted_volatility,
         count(*) OVER g AS n_runs,
         row_number() OVER (PARTITION BY t.symbol, f.forecast_date ORDER BY f.created_at DESC NULLS LAST, f.id DESC) AS k
  FROM volatility_forecasts f JOIN tickers t ON t.id = f.ticker_id
  WINDOW g AS (PARTITION BY t.symbol, f.forecast_date)
) x WHERE k = 1

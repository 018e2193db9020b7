-- Sum of predicted volatility and row count per symbol over every stored run.
SELECT t.symbol, CAST(sum(f.predicted_volatility) AS DECIMAL(20,6)) AS total, count(*) AS n_rows
FROM volatility_forecasts f JOIN tickers t ON t.id = f.ticker_id GROUP BY t.symbol

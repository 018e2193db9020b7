-- Holdings of registered tickers with symbol and weight as a double.
SELECT h.id, h.portfolio_id, t.symbol, CAST(h.weight AS DOUBLE) AS weight
FROM portfolio_holdings h JOIN tickers t ON t.id = h.ticker_id

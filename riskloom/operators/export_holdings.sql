-- Holdings extract rows.
SELECT h.portfolio_id, t.symbol, h.weight FROM portfolio_holdings h JOIN tickers t ON t.id = h.ticker_id

-- Summed weight per portfolio and symbol and its share of the portfolio total.
WITH s AS (
  SELECT h.portfolio_id, t.symbol, sum(CAST(h.weight AS DOUBLE)) AS weight
  FROM portfolio_holdings h JOIN tickers t ON t.id = h.ticker_id GROUP BY h.portfolio_id, t.symbol
)
SELECT portfolio_id, symbol, weight,
       CASE WHEN sum(weight) OVER (PARTITION BY portfolio_id) <> 0 THEN weight / sum(weight) OVER (PARTITION BY portfolio_id) END AS share
FROM s

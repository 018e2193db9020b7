-- Every priced symbol's weight in each portfolio: held weight or 0.
WITH dup AS (SELECT portfolio_id FROM portfolio_holdings GROUP BY portfolio_id, ticker_id HAVING count(*) > 1),
ports AS (SELECT DISTINCT portfolio_id FROM portfolio_holdings WHERE portfolio_id NOT IN (SELECT portfolio_id FROM dup)),
priced AS (SELECT DISTINCT t.id AS ticker_id, t.symbol FROM daily_prices d JOIN tickers t ON t.id = d.ticker_id)
SELECT p.portfolio_id, pr.symbol, coalesce(CAST(h.weight AS DOUBLE), 0.0) AS weight
FROM ports p CROSS JOIN priced pr
LEFT JOIN portfolio_holdings h ON h.portfolio_id = p.portfolio_id AND h.ticker_id = pr.ticker_id

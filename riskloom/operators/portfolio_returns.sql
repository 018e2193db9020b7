-- Daily portfolio log return on each portfolio's complete dates, stated directly:
-- per-portfolio calendar, returns against the previous calendar date, and a date kept
-- only when every symbol of the portfolio's universe has a return on it.
WITH dup AS (
  SELECT portfolio_id FROM portfolio_holdings GROUP BY portfolio_id, ticker_id HAVING count(*) > 1
),
held AS (
  SELECT h.portfolio_id, h.ticker_id, CAST(h.weight AS DOUBLE) AS weight
  FROM portfolio_holdings h JOIN tickers t ON t.id = h.ticker_id
  WHERE h.portfolio_id NOT IN (SELECT portfolio_id FROM dup)
    AND h.ticker_id IN (SELECT ticker_id FROM daily_prices)
),
usize AS (SELECT portfolio_id, count(*) AS n FROM held GROUP BY portfolio_id),
pbars AS (
  SELECT DISTINCT h.portfolio_id, d.ticker_id, d.price_date, CAST(d.close_price AS DOUBLE) AS close
  FROM held h JOIN daily_prices d ON d.ticker_id = h.ticker_id
),
cal AS (
  SELECT portfolio_id, price_date,
         lag(price_date) OVER (PARTITION BY portfolio_id ORDER BY price_date) AS prev
  FROM (SELECT DISTINCT portfolio_id, price_date FROM pbars) x
),
ret AS (
  SELECT c.portfolio_id, c.price_date, b.ticker_id, ln(b.close / pb.close) AS r
  FROM cal c
  JOIN pbars b ON b.portfolio_id = c.portfolio_id AND b.price_date = c.price_date
  JOIN pbars pb ON pb.portfolio_id = c.portfolio_id AND pb.ticker_id = b.ticker_id AND pb.price_date = c.prev
  WHERE b.close > 0 AND pb.close > 0
)
SELECT r.portfolio_id, r.price_date, sum(h.weight * r.r) AS portfolio_return
FROM ret r
JOIN held h ON h.portfolio_id = r.portfolio_id AND h.ticker_id = r.ticker_id
JOIN usize u ON u.portfolio_id = r.portfolio_id
GROUP BY r.portfolio_id, r.price_date, u.n
HAVING count(*) = u.n

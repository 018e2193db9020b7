-- Portfolio risk on the calendar complete for every priced symbol, unheld ones at weight 0.
WITH bars AS (
  SELECT DISTINCT d.ticker_id, t.symbol, d.price_date, CAST(d.close_price AS DOUBLE) AS close, d.volume
  FROM daily_prices d JOIN tickers t ON t.id = d.ticker_id
),
cal AS (
  SELECT price_date, lag(price_date) OVER (ORDER BY price_date) AS prev
  FROM (SELECT DISTINCT price_date FROM bars) c
),
ret AS (
  SELECT b.ticker_id, b.symbol, b.price_date, ln(b.close / p.close) AS r, b.volume
  FROM bars b
  JOIN cal c ON c.price_date = b.price_date
  JOIN bars p ON p.ticker_id = b.ticker_id AND p.price_date = c.prev
  WHERE b.close > 0 AND p.close > 0
),
complete AS (
  SELECT price_date FROM ret GROUP BY price_date
  HAVING count(*) = (SELECT count(DISTINCT ticker_id) FROM bars)
),
dup AS (SELECT portfolio_id FROM portfolio_holdings GROUP BY portfolio_id, ticker_id HAVING count(*) > 1),
ports AS (SELECT DISTINCT portfolio_id FROM portfolio_holdings WHERE portfolio_id NOT IN (SELECT portfolio_id FROM dup)),
series AS (
  SELECT po.portfolio_id, c.price_date,
         coalesce((SELECT sum(CAST(h.weight AS DOUBLE) * r.r) FROM ret r JOIN portfolio_holdings h
                   ON h.ticker_id = r.ticker_id WHERE h.portfolio_id = po.portfolio_id AND r.price_date = c.price_date), 0.0) AS v
  FROM ports po CROSS JOIN complete c
)
SELECT po.portfolio_id, count(s.v) AS n_dates,
       quantile_cont(s.v, 0.05) AS var_95,
       quantile_cont(s.v, 0.01) AS var_99,
       avg(s.v) - 1.6448536269514722 * stddev_samp(s.v) AS param_var_95,
       CASE WHEN stddev_samp(s.v - CAST(0.04 AS DOUBLE) / 252) <> 0
            THEN avg(s.v - CAST(0.04 AS DOUBLE) / 252) / stddev_samp(s.v - CAST(0.04 AS DOUBLE) / 252) * sqrt(252)
       END AS sharpe_ratio
FROM ports po LEFT JOIN series s ON s.portfolio_id = po.portfolio_id GROUP BY po.portfolio_id

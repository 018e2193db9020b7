-- Risk measures of each priced symbol over its own returns on the shared calendar.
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
priced AS (
  SELECT DISTINCT t.symbol FROM daily_prices d JOIN tickers t ON t.id = d.ticker_id
)
SELECT pr.symbol, count(ret.r) AS n_dates,
       quantile_cont(ret.r, 0.05) AS var_95,
       quantile_cont(ret.r, 0.01) AS var_99,
       avg(ret.r) - 1.6448536269514722 * stddev_samp(ret.r) AS param_var_95,
       CASE WHEN stddev_samp(ret.r - CAST(0.04 AS DOUBLE) / 252) <> 0
            THEN avg(ret.r - CAST(0.04 AS DOUBLE) / 252) / stddev_samp(ret.r - CAST(0.04 AS DOUBLE) / 252) * sqrt(252)
       END AS sharpe_ratio
FROM priced pr LEFT JOIN ret ON ret.symbol = pr.symbol
GROUP BY pr.symbol

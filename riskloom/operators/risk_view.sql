-- Average VaR 95, VaR 99 and Sharpe per portfolio and day of month.
SELECT portfolio_id, CAST(dayofmonth(calc_date) AS INTEGER) AS day_of_month,
       avg(CAST(var_95 AS DOUBLE)) AS avg_var_95, avg(CAST(var_99 AS DOUBLE)) AS avg_var_99,
       avg(CAST(sharpe_ratio AS DOUBLE)) AS avg_sharpe
FROM risk_metrics GROUP BY portfolio_id, dayofmonth(calc_date)

-- Most recently created risk run per portfolio and date.
SELECT portfolio_id, calc_date, id, var_95, var_99, sharpe_ratio, n_runs FROM (
  SELECT *, count(*) OVER g AS n_runs,
         row_number() OVER (PARTITION BY portfolio_id, calc_date ORDER BY created_at DESC NULLS LAST, id DESC) AS k
  FROM risk_metrics WINDOW g AS (PARTITION BY portfolio_id, calc_date)
) x WHERE k = 1

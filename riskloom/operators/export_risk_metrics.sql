-- Risk history extract rows.
SELECT id, portfolio_id, calc_date, var_95, var_99, sharpe_ratio, created_at FROM risk_metrics

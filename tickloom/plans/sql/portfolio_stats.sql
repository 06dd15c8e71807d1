WITH plain AS (
    SELECT series_id, product(1 + ret) AS g, stddev_samp(ret) * sqrt(252) AS volatility,
           CASE WHEN count(*) >= 3 THEN if(min(ret) = max(ret), 0, skewness(ret * 1000)) END AS skewness,
           CASE WHEN count(*) >= 4 THEN if(min(ret) = max(ret), 0, kurtosis(ret * 1000)) END AS kurtosis,
           max(ret) AS best_day, min(ret) AS worst_day, avg((ret > 0)::INT) AS positive_days,
           coalesce(avg(ret) FILTER (ret > 0), 0) AS average_win, coalesce(avg(ret) FILTER (ret < 0), 0) AS average_loss
    FROM series_returns GROUP BY series_id
)
SELECT series_id, n_days, g - 1 AS total_return, if(g < 0, NULL, pow(abs(g), 252 / n_days) - 1) AS annual_return,
       volatility, sharpe, sortino, calmar, max_drawdown, var_5, cvar_5, skewness, kurtosis, best_day, worst_day,
       positive_days, average_win, average_loss
FROM plain JOIN risk_ratios USING (series_id) JOIN value_at_risk USING (series_id)

WITH days AS (
    SELECT model_name, ticker, daily_return AS ret, market,
           quantile_cont(daily_return, 0.05) OVER (PARTITION BY model_name, ticker) AS var_5,
           (SELECT var_samp(market) FROM market_returns) AS market_variance
    FROM equity_curve LEFT JOIN market_returns ON ret_date = bar_date
)
SELECT model_name, ticker, count(*) AS n_days, stddev_samp(ret) * sqrt(252) AS volatility,
       if(stddev_samp(ret) > 1e-8, (avg(ret) - 0.02 / 252) / stddev_samp(ret) * sqrt(252), 0) AS sharpe_strict,
       var_5, avg(ret) FILTER (ret <= var_5 + 1e-17) AS cvar_5,
       if(market_variance > 0, covar_samp(ret, market) / market_variance, 0) AS beta
FROM days GROUP BY model_name, ticker, var_5, market_variance

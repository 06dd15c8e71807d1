WITH dates AS (SELECT DISTINCT model_name, bar_date FROM equity_curve),
members AS (SELECT DISTINCT model_name, ticker FROM equity_curve),
valued AS (
    SELECT model_name, bar_date, count(*) AS runs, sum(coalesce(equity, 10000) ORDER BY ticker) AS value
    FROM (SELECT * FROM dates JOIN members USING (model_name)) ASOF LEFT JOIN equity_curve USING (model_name, ticker, bar_date)
    GROUP BY ALL
),
returned AS (
    SELECT *, coalesce(value / lag(value) OVER dated - 1, 0) AS ret, value / max(value) OVER dated - 1 AS drawdown
    FROM valued WINDOW dated AS (PARTITION BY model_name ORDER BY bar_date)
),
levels AS (
    SELECT model_name, unnest([1, 5, 10]) AS tail_percent, unnest(quantile_cont(ret, [0.01, 0.05, 0.1])) AS var_return
    FROM returned GROUP BY model_name
)
SELECT model_name, tail_percent, runs, count(*) AS n_days, arg_max(value, bar_date) AS final_value,
       final_value / (10000 * runs) - 1 AS total_return, stddev_samp(ret) * sqrt(252) AS volatility,
       if(stddev_samp(ret) > 1e-8, (avg(ret) - 0.02 / 252) * sqrt(252) / stddev_samp(ret), 0) AS sharpe_strict,
       min(drawdown) AS max_drawdown, var_return, avg(ret) FILTER (ret <= var_return + 1e-18) AS cvar_return
FROM returned JOIN levels USING (model_name) GROUP BY model_name, tail_percent, runs, var_return

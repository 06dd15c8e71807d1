SELECT series_id, count(*) AS n_days, var_5, avg(ret) FILTER (ret <= var_5 + 1e-15) AS cvar_5,
       count(*) FILTER (ret <= var_5 + 1e-15) AS tail_days
FROM (SELECT *, quantile_cont(ret, 0.05) OVER (PARTITION BY series_id) AS var_5 FROM series_returns)
GROUP BY ALL

WITH matched AS (
    SELECT series_id, count(market) AS matched_days, covar_samp(ret, market) AS covariance,
           avg(ret - market) AS active, stddev_samp(ret - market) AS tracking,
           (SELECT var_samp(market) FROM market_returns) AS market_variance,
           (SELECT avg(market) FROM market_returns) AS market_mean
    FROM series_returns LEFT JOIN market_returns USING (ret_date) GROUP BY series_id
)
SELECT series_id, matched_days, if(market_variance > 0, covariance / market_variance, 0) AS beta,
       annual_return - (0.02 + beta * (252 * market_mean - 0.02)) AS alpha,
       if(tracking = 0, 0, sqrt(252) * active / tracking) AS information_ratio
FROM matched JOIN portfolio_stats USING (series_id)

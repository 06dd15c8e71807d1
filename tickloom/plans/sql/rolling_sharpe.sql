SELECT series_id, ret_date,
       if(count(*) OVER w = 252 AND min(ret) OVER w < max(ret) OVER w,
          avg(ret) OVER w / stddev_samp(ret) OVER w * sqrt(252), NULL) AS rolling_sharpe
FROM series_returns WINDOW w AS (PARTITION BY series_id ORDER BY ret_date ROWS 251 PRECEDING)

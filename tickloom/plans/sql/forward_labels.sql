SELECT ticker, ts, lead(close_price) OVER (PARTITION BY ticker ORDER BY ts) / close_price - 1 AS future_return,
       if(future_return > 0, 1, 0) AS label_binary,
       CASE WHEN future_return > 0.01 THEN 1 WHEN future_return < -0.01 THEN -1 ELSE 0 END AS label_threshold
FROM first_intraday_rows WHERE close_price > 0

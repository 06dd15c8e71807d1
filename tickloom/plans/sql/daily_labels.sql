SELECT ticker, bar_date, lead(c) OVER (PARTITION BY ticker ORDER BY bar_date) / c - 1 AS future_return,
       if(future_return > 0, 1, 0) AS label_binary,
       CASE WHEN future_return > 0.01 THEN 1 WHEN future_return < -0.01 THEN -1 ELSE 0 END AS label_threshold
FROM priced_daily_rows WHERE c > 0
UNION ALL SELECT ticker, bar_date, NULL, NULL, NULL FROM priced_daily_rows WHERE c IS NULL OR c <= 0

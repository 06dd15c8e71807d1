SELECT ticker, bar_date, close_price,
       if(count(c) OVER w20 = 20, avg(c) OVER w20, NULL) AS ma_20,
       if(count(c) OVER w50 = 50, avg(c) OVER w50, NULL) AS ma_50,
       volume
FROM priced_daily_rows
WINDOW w AS (PARTITION BY ticker ORDER BY bar_date), w20 AS (w ROWS 19 PRECEDING), w50 AS (w ROWS 49 PRECEDING)

SELECT ticker, ts, (close_price > lag(close_price) OVER w)::INT::DOUBLE AS rose,
       if(row_number() OVER w >= 21, median(close_price) OVER (w ROWS 20 PRECEDING), NULL) AS median_21
FROM first_intraday_rows WHERE close_price > 0
WINDOW w AS (PARTITION BY ticker ORDER BY ts)

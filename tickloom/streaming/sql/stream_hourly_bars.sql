WITH candles AS (
    SELECT ticker, date_trunc('hour', ts) AS hour_start, arg_min(open_price, ts) AS open_price,
           max(high_price) AS high_price, min(low_price) AS low_price, arg_max(close_price, ts) AS close_price,
           sum(volume)::BIGINT AS volume, count(*) AS bar_count
    FROM first_intraday_rows WHERE COLUMNS('_price$') > 0 AND volume >= 0 GROUP BY ALL
)
SELECT *, if(row_number() OVER w >= 5, avg(close_price) OVER (w ROWS 4 PRECEDING), NULL) AS ma_5,
       if(row_number() OVER w >= 20, avg(close_price) OVER (w ROWS 19 PRECEDING), NULL) AS ma_20
FROM candles WINDOW w AS (PARTITION BY ticker ORDER BY hour_start)

WITH broken AS (
    SELECT ticker,
           if(high_price < low_price, 1, 0) AS high_below_low,
           if(high_price < open_price, 1, 0) AS high_below_open,
           if(high_price < close_price, 1, 0) AS high_below_close,
           if(low_price > open_price, 1, 0) AS low_above_open,
           if(low_price > close_price, 1, 0) AS low_above_close,
           if(volume < 0, 1, 0) AS negative_volume,
           greatest(high_below_low, high_below_open, high_below_close, low_above_open, low_above_close,
                    negative_volume) AS bad_rows
    FROM daily_rows
)
SELECT ticker, count(*) AS total_rows, sum(COLUMNS(* EXCLUDE (ticker)))::BIGINT, max(bad_rows) = 0 AS is_valid
FROM broken GROUP BY ticker

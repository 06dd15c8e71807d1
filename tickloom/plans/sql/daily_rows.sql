-- All daily rows, with NaN and infinity as null.
SELECT row_id, ticker, bar_date, volume,
       CASE WHEN isfinite(COLUMNS('_price$|adj_close')) THEN COLUMNS('_price$|adj_close') END
FROM daily_bars

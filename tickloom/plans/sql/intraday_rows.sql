-- All intraday messages, with NaN and infinity as null.
SELECT ticker, ts, msg_id, CASE WHEN isfinite(COLUMNS('_price$')) THEN COLUMNS('_price$') END, volume
FROM intraday_bars

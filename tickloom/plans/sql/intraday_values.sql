-- Every present price and volume of the intraday feed as a row of its own.
UNPIVOT (SELECT ticker, COLUMNS('_price$|volume')::DOUBLE FROM intraday_rows)
ON open_price, high_price, low_price, close_price, volume INTO NAME column_name VALUE x

SELECT ticker, bar_date, row_id, open_price, high_price, low_price, close_price, adj_close, volume
FROM daily_rows
WHERE COLUMNS('_price$|volume') IS NOT NULL
  AND (adj_close IS NOT NULL OR ticker NOT IN (SELECT ticker FROM daily_rows WHERE adj_close IS NOT NULL))
QUALIFY row_id = min(row_id) OVER (PARTITION BY ticker, bar_date)

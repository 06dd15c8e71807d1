SELECT * FROM intraday_rows
WHERE high_price >= open_price AND high_price >= close_price AND high_price >= low_price
  AND low_price <= open_price AND low_price <= close_price AND volume >= 0
QUALIFY row_number() OVER (PARTITION BY ticker, ts ORDER BY msg_id) = 1

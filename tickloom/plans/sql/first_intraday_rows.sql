-- The first message per ticker and time.
SELECT * FROM intraday_rows
QUALIFY row_number() OVER (PARTITION BY ticker, ts ORDER BY msg_id) = 1

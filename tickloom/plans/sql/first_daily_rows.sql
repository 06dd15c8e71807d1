-- The first delivery per ticker and date.
SELECT * FROM daily_rows
QUALIFY row_number() OVER (PARTITION BY ticker, bar_date ORDER BY row_id) = 1

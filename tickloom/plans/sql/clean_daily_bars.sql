SELECT ticker, bar_date, row_id, coalesce(
           last_value(COLUMNS('_price$|adj_close|volume') IGNORE NULLS) OVER earlier,
           last_value(COLUMNS('_price$|adj_close|volume') IGNORE NULLS) OVER later)
FROM (SELECT * EXCLUDE (volume), volume FROM daily_rows)
WINDOW earlier AS (PARTITION BY ticker ORDER BY bar_date, row_id),
       later AS (PARTITION BY ticker ORDER BY bar_date DESC, row_id DESC)
QUALIFY row_id = min(row_id) OVER (PARTITION BY ticker, bar_date)

SELECT ticker, count(*) AS total_rows,
       count(*) - count(open_price) AS null_open, count(*) - count(high_price) AS null_high,
       count(*) - count(low_price) AS null_low, count(*) - count(close_price) AS null_close,
       count(*) - count(adj_close) AS null_adj_close, count(*) - count(volume) AS null_volume,
       count(*) - count(DISTINCT (open_price, high_price, low_price, close_price, adj_close, volume)) AS duplicate_rows,
       count(*) - count(DISTINCT bar_date) AS repeated_dates,
       min(bar_date) AS first_date, max(bar_date) AS last_date, (last_date - first_date)::INT AS total_days
FROM daily_rows GROUP BY ticker

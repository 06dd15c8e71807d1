SELECT ticker, bar_date, open_price, high_price, low_price, close_price, adj_close, volume
FROM first_daily_rows WHERE bar_date >= '2000-01-01' AND bar_date < '2025-07-30'

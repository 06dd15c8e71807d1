-- Daily bars with their price c: the adjusted close, or the close for a ticker that has none.
SELECT *, if(count(adj_close) OVER (PARTITION BY ticker) > 0, adj_close, close_price) AS c FROM first_daily_rows

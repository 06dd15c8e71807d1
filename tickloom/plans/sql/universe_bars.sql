SELECT ticker, bar_date, high_price, low_price, open_price, close_price, volume
FROM daily_bars
WHERE bar_date >= '2000-01-01' AND bar_date < '2021-11-12'
  AND ticker IN (SELECT ticker FROM ticker_lists WHERE list_name = 'exchange' ORDER BY entry_id LIMIT 25)
QUALIFY row_id = min(row_id) OVER (PARTITION BY ticker, bar_date)

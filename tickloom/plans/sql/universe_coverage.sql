SELECT list_name, l.ticker, count(DISTINCT entry_id) AS entries, min(entry_id) AS first_entry_id,
       count(DISTINCT bar_date) AS bar_count, min(bar_date) AS first_date, max(bar_date) AS last_date,
       CASE WHEN bar_count = 0 THEN 'no_data' WHEN bar_count <= 252 THEN 'too_short' ELSE 'ok' END AS status
FROM ticker_lists l
LEFT JOIN daily_bars b ON b.ticker = l.ticker AND bar_date >= '2000-01-01' AND bar_date < '2021-11-12'
WHERE l.ticker IS NOT NULL
GROUP BY list_name, l.ticker

-- Each message once, and whether one that was sent before it is more than an hour ahead of it.
SELECT *, max(ts) OVER (ORDER BY msg_id ROWS UNBOUNDED PRECEDING) > ts + INTERVAL 60 MINUTE AS is_late
FROM (SELECT DISTINCT * FROM intraday_rows)

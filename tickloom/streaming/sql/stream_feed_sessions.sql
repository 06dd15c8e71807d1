WITH bars AS (
    SELECT * FROM judged_messages WHERE NOT is_late QUALIFY row_number() OVER (PARTITION BY ticker, ts ORDER BY msg_id) = 1
),
paused AS (SELECT *, ts > lag(ts) OVER (PARTITION BY ticker ORDER BY ts) + INTERVAL 30 MINUTE AS begins FROM bars),
numbered AS (SELECT *, count(*) FILTER (begins) OVER (PARTITION BY ticker ORDER BY ts) AS session_no FROM paused)
SELECT ticker, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS bar_count, first(open_price ORDER BY ts) AS open_price,
       max(high_price) AS high_price, min(low_price) AS low_price, last(close_price ORDER BY ts) AS close_price,
       sum(volume)::BIGINT AS volume, (SELECT max(ts) FROM intraday_rows) > max(ts) + INTERVAL 90 MINUTE AS is_closed
FROM numbered GROUP BY ticker, session_no

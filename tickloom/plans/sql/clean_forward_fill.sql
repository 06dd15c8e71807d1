SELECT ticker, ts, msg_id, coalesce(
           last_value(COLUMNS('_price$|volume') IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY ts, msg_id),
           last_value(COLUMNS('_price$|volume') IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY ts DESC, msg_id DESC))
FROM (SELECT DISTINCT * FROM intraday_rows)
QUALIFY msg_id = min(msg_id) OVER (PARTITION BY ticker, ts)

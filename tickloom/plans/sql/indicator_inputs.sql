-- The four sets of bars that indicators are computed on, told apart by `kind`, with their price c.
WITH gappy AS (
    SELECT 'daily' AS kind, bar_date::TIMESTAMP AS ts, * FROM first_daily_rows
    UNION ALL BY NAME
    SELECT 'basic' AS kind, bar_date::TIMESTAMP AS ts, * FROM first_daily_rows
    WHERE bar_date BETWEEN '2000-01-01' AND '2021-11-11'
    UNION ALL BY NAME
    SELECT 'intraday' AS kind, * FROM first_intraday_rows
), filled AS (
    SELECT kind, ticker, ts, coalesce(
               last_value(COLUMNS('_price$|adj_close|volume') IGNORE NULLS) OVER later,
               last_value(COLUMNS('_price$|adj_close|volume') IGNORE NULLS) OVER earlier)
    FROM gappy
    WINDOW later AS (PARTITION BY kind, ticker ORDER BY ts DESC), earlier AS (PARTITION BY kind, ticker ORDER BY ts)
    UNION ALL BY NAME
    SELECT 'priced' AS kind, * EXCLUDE (msg_id) FROM first_intraday_rows WHERE close_price > 0
)
SELECT * REPLACE (volume::DOUBLE AS volume),
       if(kind = 'basic', adj_close, coalesce(adj_close, close_price)) AS c,
       row_number() OVER (PARTITION BY kind, ticker ORDER BY ts) AS n
FROM filled

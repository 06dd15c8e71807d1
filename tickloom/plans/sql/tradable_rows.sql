-- The daily bars that can be traded, numbered from 0, with the next open and the volatility before them.
WITH numbered AS (
    SELECT *, row_number() OVER w - 1 AS n, count(*) OVER (PARTITION BY ticker) AS total,
           close_price / lag(close_price) OVER w - 1 AS ret
    FROM first_daily_rows WHERE open_price > 0 AND close_price > 0
    WINDOW w AS (PARTITION BY ticker ORDER BY bar_date)
)
SELECT *, coalesce(stddev_samp(ret) OVER earlier, 0.02) AS volatility
FROM numbered
WINDOW earlier AS (PARTITION BY ticker ORDER BY n ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)

WITH RECURSIVE moves AS MATERIALIZED (
    SELECT ticker, ts, row_number() OVER w AS n,
           greatest(close_price - lag(close_price) OVER w, 0) AS gain,
           greatest(lag(close_price) OVER w - close_price, 0) AS loss
    FROM first_intraday_rows WHERE close_price > 0
    WINDOW w AS (PARTITION BY ticker ORDER BY ts)
), walk AS (
    SELECT ticker, max(n) AS n, avg(gain) AS avg_gain, avg(loss) AS avg_loss
    FROM moves WHERE n BETWEEN 2 AND 15 GROUP BY ticker HAVING count(*) = 14
    UNION ALL
    SELECT m.ticker, m.n, (13 * avg_gain + gain) / 14, (13 * avg_loss + loss) / 14
    FROM walk w JOIN moves m ON m.ticker = w.ticker AND m.n = w.n + 1
)
SELECT ticker, ts, avg_gain, avg_loss, 100 * avg_gain / nullif(avg_gain + avg_loss, 0) AS rsi_14
FROM moves LEFT JOIN walk USING (ticker, n)

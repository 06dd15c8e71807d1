WITH RECURSIVE accepted AS (
    SELECT ticker, ts, close_price FROM intraday_rows WHERE close_price > 0
    WINDOW sent_before AS (PARTITION BY ticker ORDER BY msg_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    QUALIFY coalesce(ts > max(ts) OVER sent_before, true)
), numbered AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY ts) AS n FROM accepted
), walk AS (
    SELECT ticker, n, close_price AS fast, close_price AS slow, 0e0 AS smooth, false AS was_above
    FROM numbered WHERE n = 1
    UNION ALL
    SELECT b.ticker, b.n,
           w.fast + 2 / 13 * (close_price - w.fast) AS new_fast,
           w.slow + 2 / 27 * (close_price - w.slow) AS new_slow,
           if(b.n <= 26, new_fast - new_slow, w.smooth + 2 / 10 * (new_fast - new_slow - w.smooth)),
           w.fast - w.slow > w.smooth
    FROM walk w JOIN numbered b ON b.ticker = w.ticker AND b.n = w.n + 1
)
SELECT ticker, ts, if(was_above, -1, 1) AS signal, close_price, fast - slow AS macd, smooth AS macd_signal
FROM walk JOIN numbered USING (ticker, n)
WHERE n >= 35 AND (macd > macd_signal) != was_above

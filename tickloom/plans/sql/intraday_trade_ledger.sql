WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT ticker, ts, close_price AS c, row_number() OVER w AS n, coalesce(c > lag(c, 5) OVER w, false) AS up
    FROM first_intraday_rows WHERE close_price > 0
    WINDOW w AS (PARTITION BY ticker ORDER BY ts)
), walk(ticker, n, reason, enters, holding, entry_n, entry_close, trade_no) AS (
    SELECT DISTINCT ticker, 0::BIGINT, '', false, false, 0::BIGINT, 0e0, 0::BIGINT FROM numbered
    UNION ALL
    SELECT b.ticker, b.n,
           CASE WHEN NOT w.holding THEN NULL
                WHEN c <= w.entry_close * 0.95 THEN 'stop_loss'
                WHEN c >= w.entry_close * 1.1 THEN 'take_profit'
                WHEN NOT up THEN 'reversal'
                WHEN b.n - w.entry_n >= 20 THEN 'max_hold' END AS why,
           up AND NOT w.holding AS opens,
           opens OR (w.holding AND why IS NULL),
           if(opens, b.n, w.entry_n), if(opens, c, w.entry_close), w.trade_no + opens::INT
    FROM walk w JOIN numbered b ON b.ticker = w.ticker AND b.n = w.n + 1
), walked AS MATERIALIZED (
    SELECT * FROM walk JOIN numbered USING (ticker, n)
)
SELECT e.ticker, e.trade_no, e.ts AS entry_ts, e.c AS entry_close, x.ts AS exit_ts, x.c AS exit_close,
       x.reason AS exit_reason, (x.n - e.n)::INT AS bars_held, (x.c - e.c) / e.c AS trade_return
FROM walked e LEFT JOIN walked x ON x.ticker = e.ticker AND x.trade_no = e.trade_no AND x.reason IS NOT NULL
WHERE e.enters

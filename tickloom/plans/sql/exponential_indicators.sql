-- The exponential averages and MACD, one bar after the other.
WITH RECURSIVE prices AS MATERIALIZED (
    SELECT kind, ticker, ts, n, c FROM indicator_inputs
), walk AS (
    SELECT kind, ticker, ts, n, c AS fast, c AS slow, 0::DOUBLE AS smooth FROM prices WHERE n = 1
    UNION ALL
    SELECT b.kind, b.ticker, b.ts, b.n,
           w.fast + 2 / 13 * (b.c - w.fast) AS new_fast,
           w.slow + 2 / 27 * (b.c - w.slow) AS new_slow,
           if(b.n <= 26, new_fast - new_slow, w.smooth + 2 / 10 * (new_fast - new_slow - w.smooth))
    FROM walk w JOIN prices b ON b.kind = w.kind AND b.ticker = w.ticker AND b.n = w.n + 1
)
SELECT kind, ticker, ts,
       if(n >= 12, fast, NULL) AS ema_12,
       if(n >= 26, slow, NULL) AS ema_26,
       ema_12 - ema_26 AS macd,
       if(n >= 34, smooth, NULL) AS macd_signal,
       macd - macd_signal AS macd_histogram,
       if(macd > macd_signal, 1, 0) AS macd_crossover
FROM walk

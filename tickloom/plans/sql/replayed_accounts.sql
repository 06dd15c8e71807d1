-- The replayed bars with their return and drawdown.
SELECT *, equity / lag(equity, 1, equity) OVER w - 1 AS daily_return,
       (equity - max(equity) OVER w) / max(equity) OVER w AS drawdown
FROM replayed_bars WINDOW w AS (PARTITION BY run ORDER BY step)

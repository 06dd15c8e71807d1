WITH grown AS (
    SELECT *, product(1 + ret) OVER w AS growth, min(ret_date) OVER w AS since
    FROM series_returns WINDOW w AS (PARTITION BY series_id ORDER BY ret_date)
)
SELECT series_id, ret_date, growth, max(growth) OVER (PARTITION BY series_id ORDER BY ret_date) AS peak,
       (growth - peak) / nullif(peak, 0) AS drawdown,
       (SELECT coalesce(product(1 + market), 1) FROM market_returns m
        WHERE m.ret_date BETWEEN g.since AND g.ret_date) AS benchmark_growth
FROM grown g

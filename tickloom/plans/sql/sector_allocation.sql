WITH sectors AS (
    SELECT ticker, arg_min(sector, entry_id) AS named FROM ticker_lists WHERE sector IS NOT NULL GROUP BY ticker
), held AS (
    SELECT *, date_trunc('month', bar_date)::DATE AS month_start, coalesce(named, 'unknown') AS sector,
           shares * close_price / sum(shares * close_price) OVER (PARTITION BY model_name, month_start) AS part
    FROM replayed_bars LEFT JOIN sectors USING (ticker) WHERE rules = 'fixed' AND shares > 0
)
SELECT model_name, month_start, sector, count(DISTINCT ticker) AS tickers_held, count(*) AS position_days,
       sum(part) AS allocation
FROM held GROUP BY ALL

WITH numbered AS (
    SELECT ticker, ts, msg_id, row_number() OVER (PARTITION BY ticker ORDER BY ts, msg_id) AS n,
           [open_price, high_price, low_price, close_price, volume::DOUBLE] AS fields
    FROM (SELECT DISTINCT * FROM intraday_rows)
), neighbours AS (
    SELECT *,
           last_value(x IGNORE NULLS) OVER up AS x0, max(if(x IS NULL, NULL, n)) OVER up AS n0,
           last_value(x IGNORE NULLS) OVER down AS x1, min(if(x IS NULL, NULL, n)) OVER down AS n1
    FROM (SELECT * EXCLUDE (fields), unnest(fields) AS x, unnest(range(5)) AS field FROM numbered)
    WINDOW up AS (PARTITION BY ticker, field ORDER BY n), down AS (PARTITION BY ticker, field ORDER BY n DESC)
), filled AS (
    SELECT ticker, ts, msg_id, list(coalesce(x, x0 + (x1 - x0) / (n1 - n0) * (n - n0), x0) ORDER BY field) AS v
    FROM neighbours GROUP BY ALL
)
SELECT ticker, ts, msg_id,
       v[1] AS open_price, v[2] AS high_price, v[3] AS low_price, v[4] AS close_price, v[5] AS volume
FROM filled QUALIFY msg_id = min(msg_id) OVER (PARTITION BY ticker, ts)

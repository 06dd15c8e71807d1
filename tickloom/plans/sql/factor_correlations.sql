WITH named AS (
    SELECT DISTINCT series_id, unnest(['strategy', 'market', 'volatility', 'gold']) AS name, unnest(range(4)) AS place
    FROM series_returns
), points AS (
    SELECT series_id, 'strategy' AS name, ret_date, ret FROM series_returns
    UNION ALL
    SELECT series_id, name, ret_date, ret FROM named JOIN factor_returns ON factor = name AND place > 0
    WHERE isfinite(ret)
), measured AS (
    SELECT series_id, a.name AS name_a, b.name AS name_b, count(*) AS n_days,
           if(min(a.ret) < max(a.ret) AND min(b.ret) < max(b.ret), corr(a.ret, b.ret), NULL) AS correlation
    FROM points a JOIN points b USING (series_id, ret_date) GROUP BY ALL
), pairs AS (
    SELECT series_id, a.name AS name_a, b.name AS name_b FROM named a JOIN named b USING (series_id)
    WHERE a.place < b.place
)
SELECT series_id, name_a, name_b, coalesce(n_days, 0) AS n_days, correlation
FROM pairs LEFT JOIN measured USING (series_id, name_a, name_b)

WITH spans AS (
    SELECT series_id,
           unnest(generate_series(date_trunc('month', min(ret_date)), max(ret_date), INTERVAL 1 MONTH)) AS month_start
    FROM series_returns GROUP BY series_id
), monthly AS (
    SELECT s.series_id, year(month_start)::INT AS ret_year, strftime(month_start, 'm%m') AS name,
           coalesce(product(1 + ret) - 1, 0) AS compounded
    FROM spans s LEFT JOIN series_returns r ON r.series_id = s.series_id AND date_trunc('month', ret_date) = month_start
    GROUP BY ALL
)
PIVOT monthly ON name IN ('m01', 'm02', 'm03', 'm04', 'm05', 'm06', 'm07', 'm08', 'm09', 'm10', 'm11', 'm12')
USING max(compounded)

WITH ranges AS (
    SELECT series_id, count(*) AS total, if(min(ret) = max(ret), 0.5, 0) AS margin,
           min(ret) - margin AS range_low, max(ret) + margin AS range_high
    FROM series_returns GROUP BY series_id
)
SELECT b.series_id, bin_no, range_low, range_high, count(ret) AS n_days,
       n_days / (total * (range_high - range_low) / 50) AS density
FROM (SELECT *, unnest(range(1, 51))::INT AS bin_no FROM ranges) b
LEFT JOIN series_returns r
    ON r.series_id = b.series_id AND bin_no = least(floor((ret - range_low) / (range_high - range_low) * 50) + 1, 50)
GROUP BY b.series_id, bin_no, range_low, range_high, total

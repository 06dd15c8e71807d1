WITH present AS (
    UNPIVOT (SELECT ticker, COLUMNS('_price$|adj_close|volume')::DOUBLE FROM daily_rows)
    ON open_price, high_price, low_price, close_price, adj_close, volume INTO NAME column_name VALUE x
), quartiles AS (
    SELECT ticker, column_name, count(*) AS n_values, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3
    FROM present GROUP BY ALL
)
SELECT ticker, column_name, n_values, q1, q3,
       count(*) FILTER (x < q1 - 1.5 * (q3 - q1) - 1e-9 OR x > q3 + 1.5 * (q3 - q1) + 1e-9) AS outliers,
       count(*) FILTER (x < 0) AS negative_values,
       count(*) FILTER (x = 0) AS zero_values
FROM present JOIN quartiles USING (ticker, column_name) GROUP BY ALL

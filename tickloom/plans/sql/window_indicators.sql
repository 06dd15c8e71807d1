-- Every indicator that is a plain window over a ticker's bars. The mean of equal prices is that price, exactly.
WITH per_bar AS (
    SELECT *, lag(close_price) OVER w AS p, lag(c) OVER w AS previous_c, lead(c) OVER w AS next_c,
           c / nullif(lag(c, 1) OVER w, 0) - 1 AS return_1d,
           c / nullif(lag(c, 5) OVER w, 0) - 1 AS return_5d,
           c / nullif(lag(c, 10) OVER w, 0) - 1 AS return_10d,
           c / nullif(lag(c, 21) OVER w, 0) - 1 AS return_21d,
           c / nullif(lag(c, 63) OVER w, 0) - 1 AS return_63d,
           ln(traded / lag(traded, 1) OVER w) AS vol_1d,
           ln(traded / lag(traded, 5) OVER w) AS vol_5d,
           ln(traded / lag(traded, 21) OVER w) AS vol_21d,
           ln(traded / lag(traded, 63) OVER w) AS vol_63d,
           ln(traded / lag(traded, 126) OVER w) AS vol_126d,
           ln(traded / lag(traded, 252) OVER w) AS vol_252d
    FROM (SELECT *, if(volume > 0, volume, NULL) AS traded FROM indicator_inputs)
    WINDOW w AS (PARTITION BY kind, ticker ORDER BY ts)
), ranged AS (
    SELECT *, if(high_price + low_price + p IS NULL, NULL,
                 greatest(high_price - low_price, abs(high_price - p), abs(low_price - p))) AS tr
    FROM per_bar
), rolled AS (
    SELECT *,
           if(count(c) OVER w5 = 5, if(min(c) OVER w5 = max(c) OVER w5, c, avg(c) OVER w5), NULL) AS ma_5,
           if(count(c) OVER w10 = 10, if(min(c) OVER w10 = max(c) OVER w10, c, avg(c) OVER w10), NULL) AS ma_10,
           if(count(c) OVER w20 = 20, if(min(c) OVER w20 = max(c) OVER w20, c, avg(c) OVER w20), NULL) AS ma_20,
           if(count(c) OVER w50 = 50, if(min(c) OVER w50 = max(c) OVER w50, c, avg(c) OVER w50), NULL) AS ma_50,
           if(count(c) OVER w200 = 200, if(min(c) OVER w200 = max(c) OVER w200, c, avg(c) OVER w200), NULL) AS ma_200,
           if(count(vol_1d) OVER w5 = 5, stddev_samp(vol_1d) OVER w5, NULL) AS vol_std_5d,
           if(count(vol_1d) OVER w21 = 21, stddev_samp(vol_1d) OVER w21, NULL) AS vol_std_21d,
           if(count(vol_1d) OVER w63 = 63, stddev_samp(vol_1d) OVER w63, NULL) AS vol_std_63d,
           if(count(vol_1d) OVER w126 = 126, stddev_samp(vol_1d) OVER w126, NULL) AS vol_std_126d,
           if(count(vol_1d) OVER w252 = 252, stddev_samp(vol_1d) OVER w252, NULL) AS vol_std_252d,
           if(count(volume) OVER w20 = 20, avg(volume) OVER w20, NULL) AS vol_ma_20,
           if(count(return_1d) OVER w5 = 5, stddev_samp(return_1d) OVER w5, NULL) AS volatility_5d,
           if(count(return_1d) OVER w10 = 10, stddev_samp(return_1d) OVER w10, NULL) AS volatility_10d,
           if(count(return_1d) OVER w20 = 20, stddev_samp(return_1d) OVER w20, NULL) AS volatility_20d,
           if(count(return_1d) OVER w60 = 60, stddev_samp(return_1d) OVER w60, NULL) AS volatility_60d,
           if(count(tr) OVER w14 = 14, avg(tr) OVER w14, NULL) AS atr,
           if(volume IS NULL, NULL, sum(if(c > previous_c, volume, -volume)) OVER w) AS obv
    FROM ranged
    WINDOW w AS (PARTITION BY kind, ticker ORDER BY ts),
           w5 AS (w ROWS 4 PRECEDING), w10 AS (w ROWS 9 PRECEDING), w14 AS (w ROWS 13 PRECEDING),
           w20 AS (w ROWS 19 PRECEDING), w21 AS (w ROWS 20 PRECEDING), w50 AS (w ROWS 49 PRECEDING),
           w60 AS (w ROWS 59 PRECEDING), w63 AS (w ROWS 62 PRECEDING), w126 AS (w ROWS 125 PRECEDING),
           w200 AS (w ROWS 199 PRECEDING), w252 AS (w ROWS 251 PRECEDING)
)
SELECT *,
       c / nullif(ma_5, 0) AS ma_5_ratio,
       c / nullif(ma_10, 0) AS ma_10_ratio,
       c / nullif(ma_20, 0) AS ma_20_ratio,
       c / nullif(ma_50, 0) AS ma_50_ratio,
       c / nullif(ma_200, 0) AS ma_200_ratio,
       if(ma_5 - ma_10 > 1e-10 * abs(ma_10), 1, 0) AS ma_5_10_cross,
       if(ma_10 - ma_20 > 1e-10 * abs(ma_20), 1, 0) AS ma_10_20_cross,
       if(ma_20 - ma_50 > 1e-10 * abs(ma_50), 1, 0) AS ma_20_50_cross,
       volume / nullif(vol_ma_20, 0) AS vol_ratio,
       (high_price - low_price) / nullif(close_price, 0) AS hl_spread,
       (close_price - open_price) / nullif(open_price, 0) AS oc_spread,
       (close_price - low_price) / nullif(high_price - low_price, 0) AS price_position,
       if((open_price - p) / nullif(p, 0) > 0.02, 1, 0) AS gap_up,
       if((p - open_price) / nullif(p, 0) > 0.02, 1, 0) AS gap_down,
       ma_20 + 2 * volatility_20d AS bb_upper,
       ma_20 - 2 * volatility_20d AS bb_lower,
       (c - bb_lower) / nullif(bb_upper - bb_lower, 0) AS bb_position
FROM rolled

SELECT * FROM (
    SELECT ticker, ts::DATE AS bar_date, open_price, high_price, low_price, volume, ma_5, ma_10, ma_20,
           macd, macd_histogram AS macd_h, macd_signal AS macd_s,
           vol_1d, vol_5d AS vol_1w, vol_21d AS vol_1m, vol_63d AS vol_3m, vol_126d AS vol_6m, vol_252d AS vol_1y,
           vol_std_5d AS vol_std_1w, vol_std_21d AS vol_std_1m, vol_std_63d AS vol_std_3m,
           vol_std_126d AS vol_std_6m, vol_std_252d AS vol_std_1y, (next_c > c)::INT AS label
    FROM window_indicators JOIN exponential_indicators USING (kind, ticker, ts)
    WHERE kind = 'basic'
) WHERE COLUMNS(*) IS NOT NULL

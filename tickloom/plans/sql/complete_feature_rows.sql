-- The bars that have all 54 features, with their label.
SELECT * FROM (
    SELECT kind, ticker, ts,
           ma_5, ma_5_ratio, ma_10, ma_10_ratio, ma_20, ma_20_ratio, ma_50, ma_50_ratio, ma_200, ma_200_ratio,
           ma_5_10_cross, ma_10_20_cross, ma_20_50_cross, macd, macd_signal, macd_histogram, macd_crossover,
           vol_1d, vol_5d, vol_std_5d, vol_21d, vol_std_21d, vol_63d, vol_std_63d, vol_126d, vol_std_126d,
           vol_252d, vol_std_252d, vol_ma_20, vol_ratio, obv,
           return_1d, return_5d, return_10d, return_21d, return_63d, hl_spread, oc_spread, price_position,
           gap_up, gap_down, volatility_5d, volatility_10d, volatility_20d, volatility_60d,
           bb_upper, bb_lower, bb_position, tr, atr,
           ma_5 * ma_20 AS ma_5_ma_20_interaction,
           macd * macd_signal AS macd_macd_signal_interaction,
           vol_ratio * return_1d AS vol_ratio_return_1d_interaction,
           volatility_20d * return_5d AS volatility_20d_return_5d_interaction,
           if(next_c > c, 1, 0) AS label
    FROM window_indicators JOIN exponential_indicators USING (kind, ticker, ts)
) WHERE COLUMNS(*) IS NOT NULL

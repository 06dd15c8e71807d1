SELECT ticker, ts, vol_1d, vol_5d, vol_std_5d, vol_21d, vol_std_21d, vol_63d, vol_std_63d, vol_126d, vol_std_126d,
       vol_252d, vol_std_252d, vol_ma_20, vol_ratio, obv
FROM window_indicators WHERE kind = 'priced'

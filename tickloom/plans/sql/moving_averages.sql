SELECT ticker, ts, ma_5, ma_5_ratio, ma_10, ma_10_ratio, ma_20, ma_20_ratio, ma_50, ma_50_ratio, ma_200, ma_200_ratio,
       ma_5_10_cross, ma_10_20_cross, ma_20_50_cross
FROM window_indicators WHERE kind = 'priced'

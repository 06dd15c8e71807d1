SELECT ticker, ts, volatility_5d, volatility_10d, volatility_20d, volatility_60d, bb_upper, bb_lower, bb_position,
       tr, atr
FROM window_indicators WHERE kind = 'priced'

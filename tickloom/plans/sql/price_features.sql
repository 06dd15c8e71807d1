SELECT ticker, ts, return_1d, return_5d, return_10d, return_21d, return_63d, hl_spread, oc_spread, price_position,
       gap_up, gap_down
FROM window_indicators WHERE kind = 'priced'

SELECT ticker, ts::DATE AS bar_date, * EXCLUDE (kind, ticker, ts) FROM complete_feature_rows WHERE kind = 'daily'

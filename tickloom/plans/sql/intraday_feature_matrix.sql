SELECT * EXCLUDE (kind) FROM complete_feature_rows WHERE kind = 'intraday'

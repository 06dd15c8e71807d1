SELECT * EXCLUDE (kind) FROM exponential_indicators WHERE kind = 'priced'

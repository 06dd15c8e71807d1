SELECT * EXCLUDE (ticker) FROM prediction_quality WHERE ticker IS NULL

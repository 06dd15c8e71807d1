SELECT b.ticker, ts, close_price, scored_at, bar_date, prediction,
       CASE WHEN isfinite(prediction_proba) THEN prediction_proba END AS prediction_proba
FROM first_intraday_rows b
LEFT JOIN signal_feed s ON s.ticker = b.ticker AND model_name = 'model_a' AND scored_at BETWEEN ts - INTERVAL 4 DAY AND ts
QUALIFY row_number() OVER (PARTITION BY b.ticker, ts ORDER BY scored_at DESC, row_id DESC) = 1

-- The first delivery per model, ticker and date.
SELECT model_name, ticker, bar_date, prediction,
       CASE WHEN isfinite(prediction_proba) THEN prediction_proba END AS prediction_proba
FROM signal_feed
QUALIFY row_number() OVER (PARTITION BY model_name, ticker, bar_date ORDER BY row_id) = 1

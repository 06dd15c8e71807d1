SELECT model_name, ticker, bar_date, open_price, high_price, low_price, close_price, volume,
       prediction, prediction_proba,
       coalesce(prediction = 1 AND prediction_proba >= 0.6, false) AS may_enter,
       coalesce(prediction = 1, false) AS may_enter_ungated
FROM run_bars

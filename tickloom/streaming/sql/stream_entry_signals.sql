SELECT model_name, ticker, bar_date, prediction_proba, close_price,
       close_price * 0.95 AS stop_price, close_price * 1.1 AS target_price
FROM join_predictions WHERE may_enter

SELECT model_name, ticker, bar_date, if(prediction = 1, 1, -1) AS signal, close_price
FROM run_bars WHERE prediction IN (0, 1)
QUALIFY prediction != lag(prediction, 1, 0) OVER (PARTITION BY model_name, ticker ORDER BY bar_date)

WITH ranked AS (
    SELECT model_name, list(ticker ORDER BY round(final_value, 8) DESC, ticker) AS tickers,
           list(final_value ORDER BY round(final_value, 8) DESC, ticker) AS amounts
    FROM long_flat_backtest GROUP BY model_name
)
SELECT model_name, tickers[1] AS top_ticker_1, tickers[2] AS top_ticker_2,
       amounts[1] AS final_value_1, amounts[2] AS final_value_2, accuracy, binary_precision
FROM ranked LEFT JOIN evaluate_models USING (model_name)

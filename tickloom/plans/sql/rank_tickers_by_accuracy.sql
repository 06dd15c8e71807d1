WITH per_ticker AS (
    SELECT ticker,
           count(*) FILTER (model_name = 'model_a') AS scored_a, count(*) FILTER (model_name = 'model_b') AS scored_b,
           avg(hit) FILTER (model_name = 'model_a') AS accuracy_a,
           avg(hit) FILTER (model_name = 'model_b') AS accuracy_b,
           (accuracy_a + accuracy_b) / 2 AS combined_accuracy
    FROM scored_predictions GROUP BY ticker
)
SELECT row_number() OVER (ORDER BY round(combined_accuracy, 13) DESC, ticker)::INT AS place, *
FROM per_ticker WHERE combined_accuracy IS NOT NULL QUALIFY place <= 10

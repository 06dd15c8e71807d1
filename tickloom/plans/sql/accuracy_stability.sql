WITH numbered AS (
    SELECT *, (row_number() OVER (PARTITION BY model_name, ticker ORDER BY bar_date) - 1) // 21 AS block
    FROM scored_predictions
)
SELECT model_name, ticker, count(*) AS blocks, avg(share) AS mean_accuracy, stddev_pop(share) AS std_accuracy,
       min(share) AS worst_accuracy, max(share) AS best_accuracy
FROM (SELECT model_name, ticker, block, avg(hit) AS share FROM numbered GROUP BY ALL)
GROUP BY ALL

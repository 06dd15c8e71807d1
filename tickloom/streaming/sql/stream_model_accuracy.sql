SELECT model_name, date_trunc('month', bar_date)::DATE AS month_start, count(*) AS scored, sum(hit)::BIGINT AS correct,
       sum(prediction)::BIGINT AS predicted_up, avg(hit) AS accuracy
FROM scored_predictions GROUP BY ALL

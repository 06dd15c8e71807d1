-- Every tradable bar once per run of its ticker, with the run's prediction.
SELECT *
FROM tradable_rows
JOIN (SELECT DISTINCT model_name, ticker FROM signal_feed) USING (ticker)
LEFT JOIN first_predictions USING (model_name, ticker, bar_date)

-- The predictions that take a side, with the label of their bar.
WITH labelled AS (
    SELECT ticker, bar_date, (lead(c) OVER (PARTITION BY ticker ORDER BY bar_date) > c)::INT AS label
    FROM priced_daily_rows WHERE c IS NOT NULL
)
SELECT *, (prediction = label)::INT AS hit
FROM first_predictions JOIN labelled USING (ticker, bar_date)
WHERE prediction IN (0, 1) AND label IS NOT NULL

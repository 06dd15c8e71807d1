-- Classification metrics per model and ticker, and per model alone where the ticker is null.
WITH confusion AS (
    SELECT model_name, ticker, count(*) AS n,
           count(*) FILTER (prediction = 1 AND label = 1) AS tp, count(*) FILTER (prediction = 1 AND label = 0) AS fp,
           count(*) FILTER (prediction = 0 AND label = 1) AS fn, count(*) FILTER (prediction = 0 AND label = 0) AS tn
    FROM scored_predictions GROUP BY GROUPING SETS ((model_name, ticker), (model_name))
), per_class AS (
    SELECT *, (tp + fn) / n AS w1, (tn + fp) / n AS w0,
           tp / greatest(tp + fp, 1) AS p1, tp / greatest(tp + fn, 1) AS r1,
           tn / greatest(tn + fn, 1) AS p0, tn / greatest(tn + fp, 1) AS r0
    FROM confusion
)
SELECT model_name, ticker, tp, fp, fn, tn, (tp + tn) / n AS accuracy,
       w1 * p1 + w0 * p0 AS "precision", w1 * r1 + w0 * r0 AS recall,
       w1 * if(tp = 0, 0, 2 * p1 * r1 / (p1 + r1)) + w0 * if(tn = 0, 0, 2 * p0 * r0 / (p0 + r0)) AS f1_score,
       p1 AS binary_precision
FROM per_class

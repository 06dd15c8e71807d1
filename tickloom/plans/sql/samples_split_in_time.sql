-- The training rows, numbered per ticker, with NaN and infinity as null.
SELECT sample_id, ticker, bar_date, CASE WHEN isfinite(COLUMNS('^feature_')) THEN COLUMNS('^feature_') END,
       row_number() OVER (PARTITION BY ticker ORDER BY bar_date, sample_id) AS n,
       count(*) OVER (PARTITION BY ticker) AS total,
       if(n <= total * 4 // 5, 'train', 'test') AS split
FROM training_rows

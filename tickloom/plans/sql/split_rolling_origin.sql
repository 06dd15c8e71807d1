SELECT fold, sample_id, ticker, bar_date, if(n <= total - (4 - fold) * (total // 4), 'train', 'test') AS split
FROM (SELECT unnest([1, 2, 3]) AS fold, * FROM samples_split_in_time)
WHERE total >= 4 AND n <= total - (3 - fold) * (total // 4)

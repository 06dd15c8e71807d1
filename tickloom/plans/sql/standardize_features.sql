SELECT sample_id, split,
       (COLUMNS('^feature_') - avg(COLUMNS('^feature_')) FILTER (split = 'train') OVER ())
       / coalesce(nullif(stddev_pop(COLUMNS('^feature_')) FILTER (split = 'train') OVER (), 0), 1)
FROM samples_split_in_time

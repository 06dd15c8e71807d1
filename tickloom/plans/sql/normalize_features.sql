SELECT sample_id, split,
       (COLUMNS('^feature_') - min(COLUMNS('^feature_')) FILTER (split = 'train') OVER ())
       / coalesce(nullif(max(COLUMNS('^feature_')) FILTER (split = 'train') OVER ()
                         - min(COLUMNS('^feature_')) FILTER (split = 'train') OVER (), 0), 1)
FROM samples_split_in_time

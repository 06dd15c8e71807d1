SELECT DISTINCT unnest(['csv', 'json']) AS file_format, series_id, ret_date, if(isfinite(ret), ret, NULL) AS ret
FROM strategy_returns

SELECT ticker, bar_date,
       coalesce((COLUMNS('_price$|^ma|^vol') - min(COLUMNS('_price$|^ma|^vol')) OVER w)
                / nullif(max(COLUMNS('_price$|^ma|^vol')) OVER w - min(COLUMNS('_price$|^ma|^vol')) OVER w, 0), 0),
       label
FROM basic_feature_matrix
WHERE ticker IN (SELECT ticker FROM ticker_lists WHERE list_name = 'core')
WINDOW w AS (PARTITION BY ticker)

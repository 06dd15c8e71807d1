-- Each account's usable marks, once, with their peak and drawdown.
SELECT *, max(equity) OVER (PARTITION BY account_id ORDER BY mark_date) AS peak,
       if(peak = 0, 0, (equity - peak) / peak) AS drawdown, count(*) OVER (PARTITION BY account_id) AS n_marks
FROM (SELECT DISTINCT * FROM account_equity WHERE isfinite(equity))

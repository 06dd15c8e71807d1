SELECT account_id, n_marks, mark_date AS last_date, equity AS last_equity, peak AS peak_equity,
       drawdown AS current_drawdown, min(drawdown) OVER (PARTITION BY account_id) AS max_drawdown
FROM account_drawdowns QUALIFY mark_date = max(mark_date) OVER (PARTITION BY account_id)

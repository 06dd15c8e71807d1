SELECT account_id, n_marks, drawdown AS max_drawdown, mark_date AS trough_date, peak AS peak_equity
FROM account_drawdowns QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY drawdown, mark_date) = 1

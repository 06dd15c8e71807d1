WITH latest AS (
    SELECT model_name, ticker, max(bar_date) AS last_date, arg_max(close_price, bar_date) AS last_close,
           list(bar_date) AS dates
    FROM run_bars GROUP BY ALL
), closed AS (
    SELECT model_name, ticker, count(*) AS closed_trades, arg_max(exit_reason, trade_no) AS last_exit_reason
    FROM trade_ledger WHERE exit_date IS NOT NULL GROUP BY ALL
)
SELECT model_name, ticker, last_date, last_close, coalesce(closed_trades, 0) AS closed_trades, last_exit_reason,
       entry_date IS NOT NULL AS in_position, entry_date, entry_close,
       if(in_position, len([d FOR d IN dates IF d > entry_date]), NULL)::INT AS bars_held,
       (last_close - entry_close) / entry_close AS open_return
FROM latest
LEFT JOIN closed USING (model_name, ticker)
LEFT JOIN (SELECT * FROM trade_ledger WHERE exit_date IS NULL) USING (model_name, ticker)

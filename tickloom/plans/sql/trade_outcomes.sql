SELECT model_name, ticker, count(*) AS trades, count(exit_date) AS closed_trades,
       count(*) FILTER (exit_reason = 'stop_loss') AS stop_loss_exits,
       count(*) FILTER (exit_reason = 'take_profit') AS take_profit_exits,
       count(*) FILTER (exit_reason = 'reversal') AS reversal_exits,
       count(*) FILTER (exit_reason = 'max_hold') AS max_hold_exits,
       count(*) FILTER (trade_return > 0) AS wins,
       sum(greatest(trade_return, 0)) AS gross_gain, sum(least(trade_return, 0)) AS gross_loss,
       gross_gain + gross_loss AS summed_return, gross_gain / nullif(-gross_loss, 0) AS profit_factor,
       avg(bars_held) AS mean_bars_held
FROM trade_ledger GROUP BY model_name, ticker

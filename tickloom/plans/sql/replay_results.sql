-- One row per replayed run, rule set and period.
SELECT model_name, ticker, rules, stop, target, slip, period, min(bar_date) AS first_date, max(bar_date) AS last_date,
       arg_max(equity, step) AS final_value, (final_value - 10000) / 10000 AS total_return,
       min(drawdown) AS max_drawdown, max(buys) AS total_trades,
       count(*) FILTER (net_profit >= -1e-9) AS winning_trades, count(*) FILTER (net_profit < -1e-9) AS losing_trades,
       winning_trades / greatest(total_trades, 1) AS win_rate, count(*) FILTER (decision = 'refused') AS refused_orders
FROM replayed_accounts GROUP BY model_name, ticker, rules, stop, target, slip, period

SELECT model_name, ticker, if(rules = 'fixed', '4', rules[-1])::INT AS params_id,
       stop AS stop_loss_pct, target AS take_profit_pct,
       final_value, total_return, max_drawdown, total_trades, winning_trades, losing_trades, win_rate,
       row_number() OVER (PARTITION BY model_name, ticker ORDER BY round(total_return, 12) DESC, params_id) = 1 AS is_best
FROM replay_results WHERE rules = 'fixed' OR rules LIKE 'grid%'

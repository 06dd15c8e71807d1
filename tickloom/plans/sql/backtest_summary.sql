SELECT model_name, ticker, 1e4 AS initial_capital,
       final_value, total_return, max_drawdown, total_trades, winning_trades, losing_trades, win_rate
FROM replay_results WHERE rules = 'fixed'

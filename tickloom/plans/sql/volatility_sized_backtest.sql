SELECT model_name, ticker,
       final_value, total_return, max_drawdown, total_trades, winning_trades, losing_trades, win_rate, refused_orders
FROM replay_results WHERE rules = 'volatility'

SELECT model_name, ticker, slip AS slippage_bps,
       final_value, total_return, max_drawdown, total_trades, winning_trades, losing_trades, win_rate
FROM replay_results WHERE rules = 'fixed' OR slip > 0

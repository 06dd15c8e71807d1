SELECT model_name, ticker, total_trades AS buys, winning_trades + losing_trades AS sells, buys > sells AS holding,
       final_value
FROM replay_results WHERE rules = 'one_share'

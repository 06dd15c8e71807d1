SELECT model_name, ticker, rules AS strategy,
       printf('%.2f%%', total_return * 100) AS total_return, printf('%.2f%%', max_drawdown * 100) AS max_drawdown,
       printf('%.2f%%', win_rate * 100) AS win_rate, total_trades, format('${:,.2f}', final_value) AS final_value
FROM replay_results WHERE rules IN ('fixed', 'volatility', 'kelly')

SELECT model_name, ticker, count(period) AS periods, min(first_date) AS first_date, max(last_date) AS last_date,
       coalesce(product(1 + total_return) - 1, 0) AS total_return, coalesce(min(max_drawdown), 0) AS max_drawdown,
       coalesce(sum(total_trades), 0)::BIGINT AS total_trades,
       coalesce(sum(winning_trades), 0)::BIGINT AS winning_trades,
       coalesce(sum(winning_trades) / nullif(sum(total_trades), 0), 0) AS win_rate
FROM (SELECT DISTINCT model_name, ticker FROM run_bars)
LEFT JOIN (SELECT * FROM replay_results WHERE rules = 'periods') USING (model_name, ticker)
GROUP BY model_name, ticker

SELECT model_name, ticker, count(*) AS decided_trades, avg((trade_return > 0)::INT) AS win_rate,
       avg(trade_return) FILTER (trade_return > 0) AS average_win,
       -avg(trade_return) FILTER (trade_return < 0) AS average_loss,
       CASE win_rate WHEN 0 THEN 0 WHEN 1 THEN 0.25
            ELSE greatest(0, least(0.25, win_rate - (1 - win_rate) / (average_win / average_loss))) END AS kelly_stake
FROM trade_ledger WHERE trade_return != 0 GROUP BY model_name, ticker

SELECT e.model_name, e.ticker, e.entries AS trade_no, e.bar_date AS entry_date, e.close_price AS entry_close,
       x.bar_date AS exit_date, x.close_price AS exit_close, x.reason AS exit_reason,
       (x.step - e.step)::INT AS bars_held, (x.close_price - e.close_price) / e.close_price AS trade_return
FROM replayed_bars e LEFT JOIN replayed_bars x ON x.run = e.run AND x.entries = e.entries AND x.decision = 'sell'
WHERE e.rules = 'fixed' AND e.decision = 'buy'

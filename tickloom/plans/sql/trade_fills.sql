SELECT b.model_name, b.ticker, b.buys AS trade_no, b.bar_date AS buy_date, b.price AS buy_price, b.shares,
       s.bar_date AS sell_date, s.price AS sell_price, 0.001 * b.shares * (b.price + coalesce(s.price, 0)) AS commission,
       s.net_profit, coalesce(s.cash, b.cash) AS cash_after
FROM replayed_bars b LEFT JOIN replayed_bars s ON s.run = b.run AND s.buys = b.buys AND s.fill = 'sell'
WHERE b.rules = 'fixed' AND b.fill = 'buy'

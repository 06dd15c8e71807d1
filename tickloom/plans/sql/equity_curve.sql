SELECT model_name, ticker, bar_date, cash, shares, equity, daily_return, drawdown
FROM replayed_accounts WHERE rules = 'fixed'

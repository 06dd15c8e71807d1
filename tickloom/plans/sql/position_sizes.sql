SELECT ticker, bar_date, volatility, 200 / close_price AS shares_fixed,
       if(volatility = 0, 0, 200 / volatility / close_price) AS shares_volatility, 2500 / close_price AS shares_kelly
FROM tradable_rows

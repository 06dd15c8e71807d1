WITH sectors AS (SELECT ticker, sector FROM ticker_lists QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY entry_id) = 1),
sold AS (SELECT * FROM trade_fills LEFT JOIN sectors USING (ticker) WHERE sell_date IS NOT NULL),
levelled AS (
    SELECT level, if(depth > 0, model_name, NULL) AS model_name, if(depth > 1, sector, NULL) AS sector,
           if(depth > 2, ticker, NULL) AS shown, if(monthly, date_trunc('month', sell_date)::DATE, NULL) AS sell_month,
           ticker AS traded, commission, net_profit
    FROM sold, (VALUES ('total', 0), ('model', 1), ('sector', 2), ('ticker', 3)) l(level, depth),
         (VALUES (true), (false)) p(monthly)
)
SELECT level, model_name, sector, shown AS ticker, sell_month, count(*) AS trades, count(DISTINCT traded) AS tickers,
       count(*) FILTER (net_profit >= -1e-9) AS winning_trades, sum(commission) AS commission, sum(net_profit) AS net_profit
FROM levelled GROUP BY ALL

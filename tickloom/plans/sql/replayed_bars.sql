-- Every run under every named set of rules, one bar after the other: first the fill at the open, then the decision.
WITH RECURSIVE rule_sets(rules, stop, target, slip) AS (
    VALUES ('fixed', 5e-2, 1e-1, 0), ('volatility', 5e-2, 1e-1, 0), ('kelly', 5e-2, 1e-1, 0),
           ('periods', 5e-2, 1e-1, 0), ('one_share', NULL, NULL, 0),
           ('grid_1', 2e-2, 5e-2, 0), ('grid_2', 2e-2, 1e-1, 0), ('grid_3', 5e-2, 5e-2, 0),
           ('slip_5', 5e-2, 1e-1, 5), ('slip_10', 5e-2, 1e-1, 10), ('slip_25', 5e-2, 1e-1, 25)
), placed AS (
    SELECT *, if(rules = 'periods', (n - 252) // 21, 0) AS period,
           CASE rules WHEN 'volatility' THEN coalesce(0.02 / nullif(volatility, 0), 0) WHEN 'kelly' THEN 0.25
                      ELSE 0.02 END AS stake,
           prediction = 1 AND (rules IN ('periods', 'one_share') OR prediction_proba >= 0.6) AS invited
    FROM (SELECT *, unnest((SELECT list(r) FROM rule_sets r), recursive := true) FROM run_bars)
    WHERE rules != 'periods' OR (n >= 252 AND 252 + period * 21 < total - 21)
), steps AS MATERIALIZED (
    SELECT *, dense_rank() OVER (ORDER BY rules, model_name, ticker, period) AS run,
           row_number() OVER w AS step, lead(open_price) OVER w AS next_open
    FROM placed WINDOW w AS (PARTITION BY rules, model_name, ticker, period ORDER BY n)
), walk(run, step, fill, price, cash, shares, outlay, net_profit, reason, wanted, decision, entry_close, entry_step) AS (
    SELECT DISTINCT run, 0::BIGINT, '', 0e0, 1e4, 0e0, 0e0, 0e0, '', 0e0, '', 0e0, 0::BIGINT FROM steps
    UNION ALL
    SELECT b.run, b.step, w.decision,
           b.open_price * if(w.decision = 'buy', 1 + slip / 10000, 1 - slip / 10000) AS quote,
           CASE w.decision WHEN 'buy' THEN w.cash - w.wanted * quote * 1.001
                           WHEN 'sell' THEN w.cash + w.shares * quote * 0.999 ELSE w.cash END AS money,
           CASE w.decision WHEN 'buy' THEN w.wanted WHEN 'sell' THEN 0 ELSE w.shares END AS held,
           if(w.decision = 'buy', w.wanted * quote * 1.001, w.outlay),
           if(w.decision = 'sell', w.shares * quote * 0.999 - w.outlay, NULL),
           CASE WHEN held = 0 THEN NULL
                WHEN b.close_price <= w.entry_close * (1 - stop) THEN 'stop_loss'
                WHEN b.close_price >= w.entry_close * (1 + target) THEN 'take_profit'
                WHEN prediction = 0 THEN 'reversal'
                WHEN rules != 'one_share' AND b.step - w.entry_step >= 20 THEN 'max_hold' END AS why,
           if(rules = 'one_share', 1, stake * money / b.close_price) AS size,
           CASE WHEN held != 0 THEN if(why IS NULL, '', 'sell')
                WHEN invited IS NOT TRUE OR stake = 0 OR (rules = 'one_share' AND money <= 100) THEN ''
                WHEN rules = 'one_share' AND next_open * 1.001 > money THEN 'refused'
                WHEN rules IN ('volatility', 'kelly') AND stake * next_open / b.close_price * 1.001 > 1 THEN 'refused'
                ELSE 'buy' END AS choice,
           if(held = 0, b.close_price, w.entry_close), if(held = 0, b.step, w.entry_step)
    FROM walk w JOIN steps b ON b.run = w.run AND b.step = w.step + 1
)
SELECT rules, stop, target, slip, model_name, ticker, period, bar_date, close_price, walk.*,
       cash + shares * close_price AS equity,
       count(*) FILTER (decision = 'buy') OVER (PARTITION BY run ORDER BY step) AS entries,
       count(*) FILTER (fill = 'buy') OVER (PARTITION BY run ORDER BY step) AS buys
FROM walk JOIN steps USING (run, step)

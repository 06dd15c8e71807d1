WITH moments AS (
    SELECT series_id, avg(e) * sqrt(252) AS reward, stddev_samp(e) AS spread,
           if(min(e) < 0, stddev_samp(e) FILTER (e < 0), 0) AS downside, min(drawdown) AS max_drawdown,
           if(product(1 + ret) < 0, NULL, pow(abs(product(1 + ret)), 252 / count(*)) - 1) AS annual,
           sum(greatest(ret, 0)) AS gains, -sum(least(ret, 0)) AS losses
    FROM (SELECT *, ret - 0.02 / 252 AS e FROM series_returns) JOIN growth_and_drawdown USING (series_id, ret_date)
    GROUP BY series_id
)
SELECT series_id, if(spread = 0, 0, reward / spread) AS sharpe, if(spread > 1e-8, reward / spread, 0) AS sharpe_strict,
       if(downside = 0, if(reward > 0, 'inf'::DOUBLE, 0), reward / downside) AS sortino, max_drawdown,
       CASE WHEN annual IS NULL THEN NULL WHEN max_drawdown = 0 THEN if(annual > 0, 'inf'::DOUBLE, 0)
            ELSE annual / abs(max_drawdown) END AS calmar,
       if(losses = 0, if(gains > 0, 'inf'::DOUBLE, 1), gains / losses) AS omega
FROM moments

-- Each series' usable returns, once.
SELECT DISTINCT * FROM strategy_returns WHERE isfinite(ret)

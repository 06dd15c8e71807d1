-- The usable returns of the market factor.
SELECT ret_date, ret AS market FROM factor_returns WHERE factor = 'market' AND isfinite(ret)

"""Jobs that measure the performance and risk of return series, accounts and intraday bars."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.formulas import bounded_mean, number, aggregate_by
from tickloom.operators import risk
from tickloom.operators.bars import filter_tradable
from tickloom.operators.joins import join_summary
from tickloom.plans import inputs
from tickloom.sources.tables import read_table
from tickloom.sources.workspace import materialize

SERIES_KEYS = ["series_id"]


def portfolio_stats(
    spark: SparkSession,
    data_dir: str,
    risk_free_rate: float = risk.RISK_FREE_RATE,
    tail_percent: float = 5,
) -> DataFrame:
    """Compute all 16 performance and risk metrics per return series."""
    returns = inputs.strategy_returns(spark, data_dir)
    tail_fraction = risk.percent_to_fraction(tail_percent)
    stats = risk.statistics(
        returns,
        SERIES_KEYS,
        risk.PORTFOLIO_METRICS,
        risk_free_rate=risk_free_rate,
        tail_share=tail_fraction,
    )
    return stats.toDF(*risk.at_level(stats.columns, tail_percent))


def risk_ratios(
    spark: SparkSession,
    data_dir: str,
    risk_free_rate: float = risk.RISK_FREE_RATE,
    omega_threshold: float = 0.0,
) -> DataFrame:
    """Compute Sharpe, Sortino, Calmar and Omega ratios per return series.

    A ratio is infinite when its numerator is positive and its risk measure is zero.
    """
    metrics = ["sharpe", "sharpe_strict", "sortino", "max_drawdown", "calmar", "omega"]
    returns = inputs.strategy_returns(spark, data_dir)
    return risk.statistics(
        returns,
        SERIES_KEYS,
        metrics,
        risk_free_rate=risk_free_rate,
        omega_threshold=omega_threshold,
    )


def value_at_risk(
    spark: SparkSession, data_dir: str, tail_percent: float = 5
) -> DataFrame:
    """Compute exact historical value at risk (VaR) and CVaR (mean return at or below VaR) per return series."""
    returns = inputs.strategy_returns(spark, data_dir)
    metrics = ["n_days", "var_5", "cvar_5", "tail_days"]
    stats = risk.statistics(
        returns, SERIES_KEYS, metrics, tail_share=risk.percent_to_fraction(tail_percent)
    )
    return stats.toDF(*risk.at_level(stats.columns, tail_percent))


def benchmark_stats(
    spark: SparkSession, data_dir: str, factor: str = "market"
) -> DataFrame:
    """Compute beta, alpha and information ratio for each return series against a benchmark factor."""
    metrics = ["matched_days", "beta", "alpha", "information_ratio"]
    benchmark = inputs.load_benchmark_returns(spark, data_dir, factor)
    return risk.statistics(
        inputs.strategy_returns(spark, data_dir), SERIES_KEYS, metrics, benchmark
    )


def growth_and_drawdown(
    spark: SparkSession, data_dir: str, factor: str = "market"
) -> DataFrame:
    """Compute cumulative growth, peak and drawdown per series and day, plus benchmark growth over the same period."""
    growth = risk.with_growth(
        inputs.strategy_returns(spark, data_dir), SERIES_KEYS
    ).drop("ret")
    return risk.with_benchmark_growth(
        growth, SERIES_KEYS, inputs.load_benchmark_returns(spark, data_dir, factor)
    )


def monthly_return_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each series' compounded monthly returns into a year-by-month table."""
    return risk.monthly_matrix(inputs.strategy_returns(spark, data_dir), SERIES_KEYS)


def rolling_sharpe(
    spark: SparkSession, data_dir: str, days: int = risk.TRADING_DAYS
) -> DataFrame:
    """Compute the rolling Sharpe ratio per return series and day."""
    rolling_stats = risk.with_rolling_risk(
        inputs.strategy_returns(spark, data_dir), SERIES_KEYS, days
    )
    return rolling_stats.select(*SERIES_KEYS, "ret_date", "rolling_sharpe")


def factor_correlations(
    spark: SparkSession,
    data_dir: str,
    factors: Sequence[str] = ("market", "volatility", "gold"),
) -> DataFrame:
    """Compute the correlation matrix of each return series and the factors, with one row per pair."""
    returns = inputs.strategy_returns(spark, data_dir)
    return risk.factor_correlation_matrix(
        returns, SERIES_KEYS, inputs.factor_returns(spark, data_dir), factors
    )


def return_histogram(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    """Compute an equal-width histogram of each series' returns, including densities."""
    return risk.histogram(inputs.strategy_returns(spark, data_dir), SERIES_KEYS, bins)


def equity_max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum drawdown of each account's equity; unfunded accounts have no drawdown."""
    equity = (
        read_table(spark, data_dir, "account_equity")
        .filter("equity IS NOT NULL")
        .distinct()
    )
    return risk.equity_drawdowns(equity).selectExpr(
        "account_id",
        "n_marks",
        "deepest.drawdown AS max_drawdown",
        "deepest.mark_date AS trough_date",
        "deepest.peak AS peak_equity",
    )


def approx_intraday_var(
    spark: SparkSession, data_dir: str, accuracy: int = 10_000, tail_percent: float = 5
) -> DataFrame:
    """Estimate intraday VaR and CVaR per ticker; the VaR quantile's relative rank error is at most ``1/accuracy``."""
    bars = filter_tradable(inputs.intraday_bars(spark, data_dir))
    returns = materialize(
        bars.selectExpr(
            "ticker", "ts", "(close_price - open_price) / open_price AS ret"
        )
    )
    quantile_expr = f"percentile_approx(ret, {number(risk.percent_to_fraction(tail_percent))}, {accuracy})"
    estimates = aggregate_by(
        returns,
        ["ticker"],
        n_bars="count(1)",
        worst_return="min(ret)",
        var_5=quantile_expr,
    )
    tail_returns = join_summary(returns, estimates, ["ticker"], "n_bars").filter(
        "ret <= var_5"
    )
    stats = aggregate_by(
        tail_returns,
        estimates.columns,
        cvar_5=bounded_mean("ret"),
        tail_bars="count(1)",
    )
    return stats.toDF(*risk.at_level(stats.columns, tail_percent))

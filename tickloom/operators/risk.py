"""Performance and risk metrics.

A returns DataFrame has key columns, ``ret_date`` and a non-null ``ret``, with one row per series and date, so every
window partition here is bounded by the number of dates. A benchmark has only ``ret_date`` and ``ret``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.formulas import (
    INFINITY,
    bounded_mean,
    correlation,
    with_columns,
    stable_stddev,
    number,
    safe_divide,
    aggregate_by,
)
from tickloom.operators.rolling import add_rolling
from tickloom.operators.series import (
    PRECEDING_FRAME,
    CUMULATIVE_FRAME,
    UNBOUNDED_FRAME,
    Series,
)

TRADING_DAYS = 252
RISK_FREE_RATE = 0.02
TAIL_PROBABILITY = 0.05
# The strict Sharpe ratio treats a series as constant unless its standard deviation exceeds this threshold.
MIN_STDDEV = 1e-8

PORTFOLIO_METRICS = (
    "n_days",
    "total_return",
    "annual_return",
    "volatility",
    "sharpe",
    "sortino",
    "calmar",
    "max_drawdown",
    "var_5",
    "cvar_5",
    "skewness",
    "kurtosis",
    "best_day",
    "worst_day",
    "positive_days",
    "average_win",
    "average_loss",
)
ANNUALIZATION_FACTOR = number(math.sqrt(TRADING_DAYS))


def at_level(names: Sequence[str], tail_percent: float) -> list[str]:
    """Replace the default 5% VaR level in metric names with ``tail_percent``, e.g. ``var_1`` or ``cvar_2_5``."""
    level = f"{tail_percent:g}".replace(".", "_")
    return [name.replace("var_5", f"var_{level}") for name in names]


def percent_to_fraction(tail_percent: float) -> float:
    """Convert a VaR level from a percentage to a fraction."""
    if not 0 <= tail_percent <= 100:
        raise ValueError(
            f"The level must be a percentage from 0 to 100, not {tail_percent}"
        )
    return float(Fraction(str(tail_percent)) / 100)


def _to_return_series(returns: DataFrame, keys: Sequence[str]) -> Series:
    return Series(returns, keys, ["ret_date"])


def with_growth(returns: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add compounded ``growth``, its running ``peak`` and ``drawdown``. The initial value does not count as a peak."""
    cumulative_window = (
        Window.partitionBy(*keys)
        .orderBy("ret_date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    series = _to_return_series(
        returns.withColumn(
            "growth", F.product(F.expr("1 + ret")).over(cumulative_window)
        ),
        keys,
    )
    return (
        series.add(peak=f"max(growth) {series.over(CUMULATIVE_FRAME)}")
        .add(drawdown=safe_divide("growth - peak", "peak"))
        .rows
    )


def with_value_at_risk(
    returns: DataFrame, keys: Sequence[str], quantile: float = TAIL_PROBABILITY
) -> DataFrame:
    """Add ``value_at_risk``: the exact quantile of each series, with linear interpolation.

    The rank is computed with integer arithmetic, so a quantile that falls on an observed return equals it exactly.
    """
    numerator, denominator = Fraction(str(quantile)).as_integer_ratio()
    series = Series(returns, keys, ["ret"])
    series = series.add(
        _rank=f"{series.position} - 1", _place=f"({series.length} - 1) * {numerator}"
    )
    interpolated = f"ret + (coalesce({series.lead('ret')}, ret) - ret) * ((_place - _rank * {denominator}) / {denominator})"
    series = series.add(
        value_at_risk=f"IF(_rank = _place DIV {denominator}, {interpolated}, NULL)"
    )
    return (
        series.add(value_at_risk=f"max(value_at_risk) {series.over(UNBOUNDED_FRAME)}")
        .drop("_rank", "_place")
        .rows
    )


def _reward_risk_ratio(reward: str, risk: str, neither: float) -> str:
    """Build SQL for reward / risk. Zero risk gives infinity if the reward is positive and ``neither`` otherwise."""
    zero_risk_value = f"CASE WHEN {reward} > 0 THEN {INFINITY} WHEN {reward} <= 0 THEN {number(neither)} END"
    return f"IF({risk} = 0, {zero_risk_value}, {safe_divide(reward, risk)})"


def _metric_exprs(risk_free_rate: float, omega_threshold: float) -> dict[str, str]:
    excess = f"(ret - {number(risk_free_rate / TRADING_DAYS)})"
    reward = f"{ANNUALIZATION_FACTOR} * avg({excess})"
    stddev = stable_stddev(excess)
    downside_stddev = f"IF(count_if({excess} < 0) = 0, 0D, {stable_stddev(f'IF({excess} < 0, {excess}, NULL)')})"
    growth = "max_by(growth, ret_date)"
    annual_return = (
        f"IF({growth} < 0, NULL, pow({growth}, {TRADING_DAYS} / count(1)) - 1)"
    )
    omega_excess = f"(ret - {number(omega_threshold)})"
    tail_return = "IF(ret <= value_at_risk, ret, NULL)"
    n = "double(count(1))"
    has_variance = "min(ret) < max(ret)"
    # Spark computes population skewness and kurtosis; apply the sample bias corrections.
    skewness = f"skewness(ret) * sqrt({n} * ({n} - 1)) / ({n} - 2)"
    kurtosis = f"(({n} + 1) * kurtosis(ret) + 6) * ({n} - 1) / (({n} - 2) * ({n} - 3))"
    return {
        "n_days": "count(1)",
        "total_return": f"{growth} - 1",
        "annual_return": annual_return,
        "volatility": f"{stable_stddev('ret')} * {ANNUALIZATION_FACTOR}",
        "sharpe": f"IF({stddev} = 0, 0D, {safe_divide(reward, stddev)})",
        "sharpe_strict": f"IF({stddev} > {number(MIN_STDDEV)}, {safe_divide(reward, stddev)}, 0D)",
        "sortino": _reward_risk_ratio(reward, downside_stddev, neither=0),
        "max_drawdown": "min(drawdown)",
        "calmar": _reward_risk_ratio(annual_return, "abs(min(drawdown))", neither=0),
        "omega": _reward_risk_ratio(
            f"sum(greatest({omega_excess}, 0D))",
            f"sum(greatest(-{omega_excess}, 0D))",
            neither=1,
        ),
        "var_5": "max(value_at_risk)",
        "cvar_5": bounded_mean(tail_return),
        "tail_days": f"count({tail_return})",
        "skewness": f"CASE WHEN {n} >= 3 THEN IF({has_variance}, {skewness}, 0D) END",
        "kurtosis": f"CASE WHEN {n} >= 4 THEN IF({has_variance}, {kurtosis}, 0D) END",
        "best_day": "max(ret)",
        "worst_day": "min(ret)",
        "positive_days": "count_if(ret > 0) / count(1)",
        "average_win": "coalesce(avg(IF(ret > 0, ret, NULL)), 0D)",
        "average_loss": "coalesce(avg(IF(ret < 0, ret, NULL)), 0D)",
    }


def _benchmark_metric_exprs(
    benchmark: DataFrame, annual_return: str, risk_free_rate: float
) -> dict[str, str]:
    mean, stddev = benchmark.selectExpr("avg(ret)", stable_stddev("ret")).first()
    matched_stddev = stable_stddev("IF(benchmark IS NULL, NULL, ret)")
    beta = (
        f"IF({matched_stddev} = 0, 0D, {safe_divide('covar_samp(ret, benchmark)', number(stddev**2))})"
        if stddev
        else "0D"
    )
    rate = number(risk_free_rate)
    tracking_error = stable_stddev("ret - benchmark")
    return {
        "matched_days": "count(benchmark)",
        "beta": beta,
        "alpha": f"{annual_return} - ({rate} + {beta} * ({TRADING_DAYS} * {number(mean)} - {rate}))",
        "information_ratio": f"IF({tracking_error} = 0, 0D, {safe_divide(f'{ANNUALIZATION_FACTOR} * avg(ret - benchmark)', tracking_error)})",
    }


def statistics(
    returns: DataFrame,
    keys: Sequence[str],
    names: Sequence[str],
    benchmark: DataFrame | None = None,
    risk_free_rate: float = RISK_FREE_RATE,
    tail_share: float = TAIL_PROBABILITY,
    omega_threshold: float = 0.0,
) -> DataFrame:
    """Compute the requested metrics for each series in one shuffle. Spark prunes unused window expressions.

    ``beta``, ``alpha``, ``information_ratio`` and ``matched_days`` require a benchmark.
    """
    metric_exprs = _metric_exprs(risk_free_rate, omega_threshold)
    if benchmark is not None:
        metric_exprs |= _benchmark_metric_exprs(
            benchmark, metric_exprs["annual_return"], risk_free_rate
        )
        returns = _broadcast_join_by_date(
            returns, benchmark.selectExpr("ret_date", "ret AS benchmark")
        )
    unknown = [name for name in names if name not in metric_exprs]
    if unknown:
        raise ValueError(
            f"Unknown statistics {unknown}; choose from {', '.join(metric_exprs)}"
        )
    enriched_df = with_value_at_risk(with_growth(returns, keys), keys, tail_share)
    return aggregate_by(
        enriched_df, keys, **{name: metric_exprs[name] for name in names}
    )


def _broadcast_join_by_date(
    df: DataFrame, daily_df: DataFrame, date_column: str = "ret_date"
) -> DataFrame:
    """Left join a narrow lookup table that has one row per date and is therefore small enough to broadcast."""
    return df.join(F.broadcast(daily_df), date_column, "left")


def with_benchmark_growth(
    returns: DataFrame, keys: Sequence[str], benchmark: DataFrame
) -> DataFrame:
    """Add ``benchmark_growth``: benchmark returns compounded over all benchmark dates since the series began.

    This is a ratio of two cumulative products. Zero counts, negative counts and logarithms are accumulated separately,
    so a total loss before the series began does not affect the result.
    """
    terms = {
        "logs": "coalesce(ln(abs(1 + ret)), 0D)",
        "zeros": "int(ret = -1)",
        "negatives": "int(ret < -1)",
    }
    series = Series(
        with_columns(benchmark, _benchmark="isnotnull(ret)"),
        ["_benchmark"],
        ["ret_date"],
    )
    series = series.add(
        **{
            name: f"sum({term}) {series.over(CUMULATIVE_FRAME)}"
            for name, term in terms.items()
        },
        _until=f"coalesce(date_sub({series.lead('ret_date')}, 1), ret_date)",
    )
    calendar_df = series.result(
        "explode(sequence(ret_date, _until)) AS _day",
        f"struct({', '.join(terms)}) AS _sums",
    )
    last_date = benchmark.selectExpr("max(ret_date)").scalar()
    df = with_columns(
        returns,
        _eve=f"date_sub(min(ret_date) {_to_return_series(returns, keys).over(CUMULATIVE_FRAME)}, 1)",
    )
    for date_column, sums_column in (("ret_date", "_now"), ("_eve", "_then")):
        df = df.withColumn("_day", F.least(date_column, last_date))
        df = _broadcast_join_by_date(
            df, calendar_df.withColumnRenamed("_sums", sums_column), "_day"
        )
    deltas = {
        name: f"(coalesce(_now.{name}, 0) - coalesce(_then.{name}, 0))"
        for name in terms
    }
    growth = f"IF({deltas['zeros']} > 0, 0D, pow(-1, {deltas['negatives']}) * exp({deltas['logs']}))"
    return df.selectExpr(*returns.columns, f"{growth} AS benchmark_growth")


def with_rolling_risk(
    returns: DataFrame, keys: Sequence[str], window_days: int = TRADING_DAYS
) -> DataFrame:
    """Add annualised ``rolling_volatility`` and ``rolling_sharpe`` over a trailing window, at a zero risk-free rate."""
    series = add_rolling(
        _to_return_series(returns, keys),
        {"_mean": ("ret", window_days)},
        {"_spread": ("ret", window_days)},
    )
    metric_exprs = {
        "rolling_volatility": f"_spread * {ANNUALIZATION_FACTOR}",
        "rolling_sharpe": f"{safe_divide('_mean', '_spread')} * {ANNUALIZATION_FACTOR}",
    }
    return series.add(**metric_exprs).drop("_mean", "_spread").rows


def period_returns(
    returns: DataFrame, keys: Sequence[str], unit: str = "month"
) -> DataFrame:
    """Compound ``ret`` by week, month, quarter or year, keyed by ``period_start``. Empty periods are omitted."""
    periods_df = with_columns(returns, period_start=f"trunc(ret_date, '{unit}')")
    return periods_df.groupBy(*keys, "period_start").agg(
        (F.product(F.expr("1 + ret")) - 1).alias("ret")
    )


def monthly_matrix(returns: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pivot monthly returns to a row per year and a column per month: 0 for gaps, null outside the series' range."""
    months = Series(period_returns(returns, keys), keys, ["period_start"])
    months = months.add(
        _until=f"coalesce(add_months({months.lead('period_start')}, -1), period_start)"
    )
    filled = months.add(
        _month="explode(sequence(period_start, _until, INTERVAL 1 MONTH))"
    )
    filled = filled.add(
        ret_year="year(_month)", ret="IF(_month = period_start, ret, 0D)"
    )
    month_exprs = {
        f"m{month:02d}": f"max(IF(month(_month) = {month}, ret, NULL))"
        for month in range(1, 13)
    }
    return aggregate_by(filled.rows, [*keys, "ret_year"], **month_exprs)


def histogram(returns: DataFrame, keys: Sequence[str], bins: int = 50) -> DataFrame:
    """Compute the count and density of each series' returns in equal-width bins, including empty bins."""
    low, high = (
        f"{agg_func}(ret) OVER (PARTITION BY {', '.join(keys)})"
        for agg_func in ("min", "max")
    )
    padding = f"IF({low} = {high}, 0.5D, 0D)"
    bounds_df = with_columns(
        returns, range_low=f"{low} - {padding}", range_high=f"{high} + {padding}"
    )
    scaled_return = safe_divide(
        "ret - range_low", "range_high - range_low", otherwise=0.5
    )
    binned_df = with_columns(
        bounds_df, bin_no=f"int(least(floor({scaled_return} * {bins}) + 1, {bins}))"
    )
    group_keys = [*keys, "range_low", "range_high"]
    counts_df = aggregate_by(binned_df, [*group_keys, "bin_no"], days="count(1)")
    count_map_df = aggregate_by(
        counts_df,
        group_keys,
        total="sum(days)",
        counts="map_from_entries(collect_list(struct(bin_no, days)))",
    )
    day_count = "coalesce(try_element_at(counts, bin_no), 0)"
    return with_columns(
        count_map_df, bin_no=f"explode(sequence(1, {bins}))"
    ).selectExpr(
        *keys,
        "bin_no",
        "range_low",
        "range_high",
        f"{day_count} AS n_days",
        f"{safe_divide(day_count, f'total * ((range_high - range_low) / {bins})')} AS density",
    )


def factor_correlation_matrix(
    returns: DataFrame,
    keys: Sequence[str],
    factor_returns: DataFrame,
    factors: Sequence[str],
) -> DataFrame:
    """Compute pairwise correlations among each series (labelled ``strategy``) and the given factors."""
    names = ["strategy", *factors]
    columns = ["ret", *(f"_factor_{index}" for index in range(len(factors)))]
    pivoted_df = (
        factor_returns.groupBy("ret_date")
        .pivot("factor", list(factors))
        .max("ret")
        .toDF("ret_date", *columns[1:])
    )
    pair_exprs = {
        (a, b): f"struct({a} a, {b} b, count({columns[a]}, {columns[b]}) n_days, "
        f"{correlation(columns[a], columns[b])} correlation)"
        for a, b in combinations(range(len(names)), 2)
    }
    strategy_pairs = ", ".join(expr for (a, _), expr in pair_exprs.items() if a == 0)
    factor_pairs = ", ".join(expr for (a, _), expr in pair_exprs.items() if a > 0)
    matrix_df = aggregate_by(
        _broadcast_join_by_date(returns, pivoted_df),
        keys,
        cells=f"array({strategy_pairs})",
    )
    if factor_pairs:
        matrix_df = matrix_df.withColumn(
            "cells",
            F.concat("cells", pivoted_df.selectExpr(f"array({factor_pairs})").scalar()),
        )
    labels = F.lit(names)
    return matrix_df.selectExpr(*keys, "inline(cells)").select(
        *keys,
        labels[F.col("a")].alias("name_a"),
        labels[F.col("b")].alias("name_b"),
        "n_days",
        "correlation",
    )


def equity_drawdowns(equity_df: DataFrame) -> DataFrame:
    """Compute each account's maximum and latest drawdown. Expects one non-null ``equity`` per ``mark_date``."""
    series = Series(equity_df, ["account_id"], ["mark_date"])
    series = series.add(peak=f"max(equity) {series.over(CUMULATIVE_FRAME)}")
    series = series.add(
        drawdown=f"{safe_divide('equity - peak', 'peak', otherwise=0)} + 0D"
    )
    return aggregate_by(
        series.rows,
        ["account_id"],
        n_marks="count(1)",
        deepest="min(struct(drawdown, mark_date, peak))",
        latest="max(struct(mark_date, equity, peak, drawdown))",
    )


def drawdown_episodes(returns: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per contiguous drawdown period, with its rank by depth within the series as ``place``."""
    series = _to_return_series(with_growth(returns, keys), keys)
    # Use a tolerance: rounding error in the cumulative product can leave a recovered series just below its peak.
    series = series.add(
        _under="coalesce(drawdown < -1e-12, false)", _next=series.lead("ret_date")
    )
    series = series.add(_episode=f"count_if(NOT _under) {series.over(PRECEDING_FRAME)}")
    episodes_df = aggregate_by(
        series.rows.filter("_under"),
        [*keys, "_episode"],
        start_date="min(ret_date)",
        trough_date="min_by(ret_date, struct(drawdown, ret_date))",
        end_date="max(ret_date)",
        recovery_date="max_by(_next, ret_date)",
        days="count(1)",
        depth="min(drawdown)",
    )
    ranked = Series(episodes_df.drop("_episode"), keys, ["depth", "start_date"])
    return ranked.add(place=f"row_number() {ranked.over()}").rows


def longest_streaks(returns: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the longest winning and losing streak of each series, in days."""
    series = _to_return_series(returns, keys)
    series = series.add(_day=series.position)
    conditions = {
        "longest_winning_streak": "ret > 0",
        "longest_losing_streak": "ret < 0",
    }
    series = series.add(
        **{
            name: f"_day - max(IF({condition}, 0, _day)) {series.over(CUMULATIVE_FRAME)}"
            for name, condition in conditions.items()
        }
    )
    return aggregate_by(
        series.rows, keys, **{name: f"max({name})" for name in conditions}
    )

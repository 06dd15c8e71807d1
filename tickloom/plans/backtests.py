"""Jobs that backtest predictions from external models. A *run* is one model's predictions for one ticker."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.formatting import formatted
from tickloom.functions.formulas import (
    with_columns,
    month_start,
    number,
    safe_divide,
    aggregate_by,
)
from tickloom.operators import backtest, replay, risk
from tickloom.operators.backtest import RESULT_METRICS, RUN_KEYS
from tickloom.operators.bars import OHLCV, filter_tradable
from tickloom.operators.intraday_replay import (
    SignalRule,
    intraday_trades,
    momentum_signal,
)
from tickloom.operators.reports import PERCENTAGES, tear_sheet
from tickloom.operators.series import Series
from tickloom.operators.strategy import (
    KELLY_CAP,
    ONE_SHARE,
    Strategy,
    build_strategy_grid,
)
from tickloom.plans import inputs
from tickloom.sources.results import save_result
from tickloom.sources.tables import read_table
from tickloom.sources.workspace import cached, materialize, resolve_output_folder

DEFAULT_GRID = {"stop_loss_pct": (0.02, 0.05), "take_profit_pct": (0.05, 0.10)}
CAPITAL_SIZING_METHODS = ("fixed", "volatility", "kelly")
MOMENTUM_BARS = 5
# Total returns within this tolerance are treated as equal, to allow for floating-point error.
RETURN_TOLERANCE = 1e-12


def simulate_accounts(spark: SparkSession, data_dir: str, rules: Strategy) -> DataFrame:
    """Return each run's account state on every bar of its ticker."""
    return backtest.run_accounts(
        inputs.load_external_prediction_feed(spark, data_dir), rules
    )


def _lookup_by_variant(values: Mapping[int, Any]) -> Column:
    return F.create_map(*(F.lit(item) for pair in values.items() for item in pair))[
        F.col("variant")
    ]


def join_predictions(
    spark: SparkSession, data_dir: str, rules: Strategy = Strategy()
) -> DataFrame:
    """Return the backtest feed: each run's bars joined to its predictions, flagged where an entry is allowed."""
    return inputs.load_external_prediction_feed(spark, data_dir).selectExpr(
        *RUN_KEYS,
        "bar_date",
        *OHLCV,
        "prediction",
        "prediction_proba",
        f"{rules.entry_formula} AS may_enter",
        f"{replace(rules, prob_threshold=None).entry_formula} AS may_enter_ungated",
    )


def signal_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bars where a model's prediction changes, as buy (1) and sell (-1) markers for price charts."""
    predictions_df = inputs.outside_predictions(spark, data_dir).filter(
        "prediction IN (0, 1)"
    )
    bars_df = filter_tradable(inputs.daily_bars(spark, data_dir))
    series = Series(
        predictions_df.join(bars_df, ["ticker", "bar_date"]), RUN_KEYS, ["bar_date"]
    )
    series = series.add(signal=f"prediction - coalesce({series.lag('prediction')}, 0)")
    return series.result(*RUN_KEYS, "bar_date", "signal", "close_price").filter(
        "signal != 0"
    )


def position_sizes(
    spark: SparkSession, data_dir: str, rules: Strategy = Strategy()
) -> DataFrame:
    """Compute each bar's position size in shares, given the initial capital, under fixed, volatility and Kelly sizing."""
    cash = number(rules.initial_capital)
    size_exprs = [
        f"{rules.sized_by(method).stake_formula} * {cash} / close_price AS shares_{method}"
        for method in CAPITAL_SIZING_METHODS
    ]
    bars_df = backtest.prepare_trading_bars(inputs.daily_bars(spark, data_dir))
    return bars_df.selectExpr("ticker", "bar_date", "volatility", *size_exprs)


def trade_ledger(
    spark: SparkSession, data_dir: str, rules: Strategy = Strategy()
) -> DataFrame:
    """Return each run's trades, from entry signal to exit by stop loss, take profit, reversal or holding limit."""
    signal_columns = [
        "entry_date",
        "entry_close",
        "exit_date",
        "exit_close",
        "exit_reason",
        "bars_held",
        "trade_return",
    ]
    return replay.trades(
        inputs.load_external_prediction_feed(spark, data_dir), rules
    ).select(*RUN_KEYS, "trade_no", *signal_columns)


def trade_fills(
    spark: SparkSession, data_dir: str, rules: Strategy = Strategy()
) -> DataFrame:
    """Return each trade's fills at the open after each signal, with commission and the resulting cash balance."""
    fill_columns = [
        "buy_date",
        "buy_price",
        "shares",
        "sell_date",
        "sell_price",
        "commission",
        "net_profit",
        "cash_after",
    ]
    trades_df = replay.trades(
        inputs.load_external_prediction_feed(spark, data_dir), rules
    )
    return trades_df.filter("buy_date IS NOT NULL").select(
        *RUN_KEYS, "trade_no", *fill_columns
    )


def trade_outcomes(
    spark: SparkSession, data_dir: str, rules: Strategy = Strategy()
) -> DataFrame:
    """Summarize each run's trades before costs: wins, summed return, profit factor and exit reasons."""
    return backtest.summarize_trades(trade_ledger(spark, data_dir, rules), RUN_KEYS)


def equity_curve(
    spark: SparkSession, data_dir: str, rules: Strategy = Strategy()
) -> DataFrame:
    """Return each run's daily holdings, equity, return and drawdown."""
    columns = ["bar_date", "cash", "shares", "equity", "daily_return", "drawdown"]
    return simulate_accounts(spark, data_dir, rules).select(*RUN_KEYS, *columns)


def backtest_summary(
    spark: SparkSession,
    data_dir: str,
    rules: Strategy = Strategy(),
    output_dir: str | None = None,
) -> DataFrame:
    """Backtest every run with stops, targets, sizing and commission. Writes the runs' ``daily_returns``."""
    output_path = resolve_output_folder(spark, output_dir, "backtest_summary")
    accounts_df = save_result(
        simulate_accounts(spark, data_dir, rules), output_path, "daily_returns"
    )
    return backtest.summarize_accounts(accounts_df, RUN_KEYS).select(
        *RUN_KEYS, "initial_capital", *RESULT_METRICS
    )


def volatility_sized_backtest(
    spark: SparkSession, data_dir: str, rules: Strategy = Strategy()
) -> DataFrame:
    """Backtest with inverse-volatility position sizing, rejecting orders that exceed available cash."""
    results_df = backtest.run_results(
        inputs.load_external_prediction_feed(spark, data_dir),
        rules.sized_by("volatility"),
    )
    return results_df.select(*RUN_KEYS, *RESULT_METRICS, "refused_orders")


def long_flat_backtest(
    spark: SparkSession, data_dir: str, rules: Strategy = ONE_SHARE
) -> DataFrame:
    """Backtest a baseline long/flat strategy: buy one share on an up prediction and sell it on a down prediction."""
    return backtest.run_results(
        inputs.load_external_prediction_feed(spark, data_dir), rules
    ).selectExpr(
        *RUN_KEYS,
        "total_trades AS buys",
        "winning_trades + losing_trades AS sells",
        "total_trades > winning_trades + losing_trades AS holding",
        "final_value",
    )


def compare_strategies(
    spark: SparkSession, data_dir: str, strategies: Mapping[str, Strategy] | None = None
) -> DataFrame:
    """Compare named strategies (by default the three sizing methods) for each run, formatted for display."""
    strategies = strategies or {
        method: Strategy().sized_by(method) for method in CAPITAL_SIZING_METHODS
    }
    results_df = backtest.run_variants(
        inputs.load_external_prediction_feed(spark, data_dir),
        dict(enumerate(strategies.values())),
    )
    return results_df.withColumn(
        "strategy", _lookup_by_variant(dict(enumerate(strategies)))
    ).selectExpr(
        *RUN_KEYS,
        "strategy",
        *(f"{formatted(name, 'percentage')} AS {name}" for name in PERCENTAGES),
        "total_trades",
        f"{formatted('final_value', 'currency')} AS final_value",
    )


def strategy_grid_search(
    spark: SparkSession,
    data_dir: str,
    grid: Mapping[str, Sequence[Any]] = DEFAULT_GRID,
    rules: Strategy = Strategy(),
) -> DataFrame:
    """Backtest every parameter combination in the grid and flag the best one per run by total return."""
    feed_df = inputs.load_external_prediction_feed(spark, data_dir)
    strategies = build_strategy_grid(rules, grid, feed_df)
    results_df = backtest.run_variants(feed_df, strategies).withColumns(
        {
            name: _lookup_by_variant(
                {
                    params_id: getattr(variant, name)
                    for params_id, variant in strategies.items()
                }
            )
            for name in grid
        }
    )
    run_window = f"OVER (PARTITION BY {', '.join(RUN_KEYS)})"
    results_df = with_columns(
        results_df,
        leading=f"total_return >= max(total_return) {run_window} - {number(RETURN_TOLERANCE)}",
    )
    is_best = f"variant = min(IF(leading, variant, NULL)) {run_window} AS is_best"
    return results_df.selectExpr(
        *RUN_KEYS, "variant AS params_id", *grid, *RESULT_METRICS, is_best
    )


def slippage_sensitivity(
    spark: SparkSession,
    data_dir: str,
    levels_bps: Sequence[int] = (0, 5, 10, 25),
    rules: Strategy = Strategy(),
) -> DataFrame:
    """Backtest every run at each slippage level, given in basis points of the open price."""
    strategies = {level: replace(rules, slippage_bps=level) for level in levels_bps}
    results_df = backtest.run_variants(
        inputs.load_external_prediction_feed(spark, data_dir), strategies
    )
    return results_df.selectExpr(*RUN_KEYS, "variant AS slippage_bps", *RESULT_METRICS)


def market_impact_backtest(
    spark: SparkSession,
    data_dir: str,
    capitals: Sequence[float] = (1e4, 1e6, 1e8),
    market_impact: float = 0.02,
    rules: Strategy = Strategy(),
) -> DataFrame:
    """Estimate each run's capacity, with market impact proportional to the square root of order size over bar volume.

    Returns one row per run and initial capital. ``impact_drag`` is the return lost relative to a zero-impact baseline.
    """
    rules = replace(rules, refuse_uncovered=True, market_impact=0.0)
    impact_variants = [
        replace(rules, initial_capital=capital, market_impact=market_impact)
        for capital in capitals
    ]
    results_df = backtest.run_variants(
        inputs.load_external_prediction_feed(spark, data_dir),
        dict(enumerate([rules, *impact_variants])),
    )
    baseline_return_expr = f"max(IF(variant = 0, total_return, NULL)) OVER (PARTITION BY {', '.join(RUN_KEYS)})"
    results_df = with_columns(
        results_df, return_without_impact=baseline_return_expr
    ).filter("variant > 0")
    drag_expr = "return_without_impact - total_return AS impact_drag"
    return results_df.selectExpr(
        *RUN_KEYS,
        "initial_capital",
        *RESULT_METRICS,
        "refused_orders",
        "return_without_impact",
        drag_expr,
    )


def walk_forward_backtest(
    spark: SparkSession,
    data_dir: str,
    warm_up: int = 252,
    period_bars: int = 21,
    rules: Strategy = Strategy(prob_threshold=None),
    output_dir: str | None = None,
) -> DataFrame:
    """Backtest consecutive periods, resetting capital for each, and compound them into one result per run.

    Writes ``daily_returns``, one time series per run, and ``periods`` with each period's dates and result.
    """
    output_path = resolve_output_folder(spark, output_dir, "walk_forward_backtest")
    keys = [*RUN_KEYS, "period"]
    period_feed_df = backtest.split_into_periods(
        inputs.load_external_prediction_feed(spark, data_dir), warm_up, period_bars
    )
    with cached(backtest.run_accounts(period_feed_df, rules)) as accounts_df:
        save_result(accounts_df.filter("period >= 0"), output_path, "daily_returns")
        summaries_df = materialize(backtest.summarize_accounts(accounts_df, keys))
    periods_df = save_result(summaries_df.filter("period >= 0"), output_path, "periods")
    runs_df = summaries_df.filter("period < 0").select(*RUN_KEYS)
    return backtest.compound_periods(runs_df.join(periods_df, RUN_KEYS, "left"))


def intraday_trade_ledger(
    spark: SparkSession,
    data_dir: str,
    signal: SignalRule = momentum_signal(MOMENTUM_BARS),
    signal_lookback: int = MOMENTUM_BARS,
    rules: Strategy = Strategy(prob_threshold=None),
) -> DataFrame:
    """Return the trades generated by a signal (five-bar momentum by default) over each ticker's full intraday history."""
    bars_df = inputs.intraday_bars(spark, data_dir).filter("close_price > 0")
    return intraday_trades(bars_df, signal, signal_lookback, rules)


def _to_return_series(accounts_df: DataFrame) -> DataFrame:
    return accounts_df.selectExpr(
        *RUN_KEYS, "bar_date AS ret_date", "daily_return AS ret"
    ).filter("ret IS NOT NULL")


def backtest_risk_stats(
    spark: SparkSession,
    data_dir: str,
    rules: Strategy = Strategy(),
    tail_percent: float = 5,
) -> DataFrame:
    """Compute volatility, Sharpe ratio, VaR, CVaR and market beta from each run's daily returns."""
    metric_names = ["n_days", "volatility", "sharpe_strict", "var_5", "cvar_5", "beta"]
    returns_df = _to_return_series(simulate_accounts(spark, data_dir, rules))
    benchmark_df = inputs.load_benchmark_returns(spark, data_dir)
    metrics_df = risk.statistics(
        returns_df,
        RUN_KEYS,
        metric_names,
        benchmark_df,
        tail_share=risk.percent_to_fraction(tail_percent),
    )
    return metrics_df.toDF(*risk.at_level(metrics_df.columns, tail_percent))


def model_portfolio_risk(
    spark: SparkSession,
    data_dir: str,
    tail_percents: Sequence[float] = (1, 5, 10),
    rules: Strategy = Strategy(),
    output_dir: str | None = None,
) -> DataFrame:
    """Aggregate each model's runs into a portfolio and compute its return, drawdown and value at risk per tail level.

    Writes the daily ``portfolio_values`` with their returns.
    """
    portfolio_df = backtest.portfolio_values(simulate_accounts(spark, data_dir, rules))
    portfolio_df = save_result(
        portfolio_df,
        resolve_output_folder(spark, output_dir, "model_portfolio_risk"),
        "portfolio_values",
    )
    final_values_df = aggregate_by(
        portfolio_df, ["model_name", "runs"], final_value="max_by(value, ret_date)"
    )
    metric_names = [
        "n_days",
        "volatility",
        "sharpe_strict",
        "max_drawdown",
        "var_5",
        "cvar_5",
    ]

    def compute_risk_metrics(tail_percent: float) -> DataFrame:
        metrics_df = risk.statistics(
            portfolio_df,
            ["model_name"],
            metric_names,
            tail_share=risk.percent_to_fraction(tail_percent),
        )
        return metrics_df.withColumn("tail_percent", F.lit(tail_percent))

    metrics_by_level_df = reduce(
        DataFrame.unionByName, map(compute_risk_metrics, dict.fromkeys(tail_percents))
    )
    return metrics_by_level_df.join(final_values_df, "model_name").selectExpr(
        *("model_name", "tail_percent", "runs", "n_days", "final_value"),
        f"final_value / ({number(rules.initial_capital)} * runs) - 1 AS total_return",
        *(
            "volatility",
            "sharpe_strict",
            "max_drawdown",
            "var_5 AS var_return",
            "cvar_5 AS cvar_return",
        ),
    )


def performance_tear_sheet(
    spark: SparkSession,
    data_dir: str,
    rules: Strategy = Strategy(),
    worst_episodes: int = 5,
    rolling_days: int = 126,
    output_dir: str | None = None,
) -> DataFrame:
    """Build each run's full performance report in long format: section, item, dates, metric and value.

    The sections cover summary metrics, streaks, monthly and yearly returns, the worst drawdown episodes, and
    month-end rolling risk. Writes the underlying ``daily_returns``.
    """
    output_path = resolve_output_folder(spark, output_dir, "performance_tear_sheet")
    returns_df = save_result(
        _to_return_series(simulate_accounts(spark, data_dir, rules)),
        output_path,
        "daily_returns",
    )
    return tear_sheet(returns_df, RUN_KEYS, worst_episodes, rolling_days)


def kelly_stakes(
    spark: SparkSession, data_dir: str, rules: Strategy = Strategy()
) -> DataFrame:
    """Estimate each run's Kelly fraction from its closed trades, for use in place of the default assumptions."""
    trade_stats_df = aggregate_by(
        trade_ledger(spark, data_dir, rules).filter("trade_return != 0"),
        RUN_KEYS,
        decided_trades="count(1)",
        win_rate="count_if(trade_return > 0) / count(1)",
        average_win="avg(IF(trade_return > 0, trade_return, NULL))",
        average_loss="avg(IF(trade_return < 0, -trade_return, NULL))",
    )
    kelly_expr = (
        "coalesce(win_rate - (1 - win_rate) * average_loss / average_win, win_rate)"
    )
    return with_columns(
        trade_stats_df,
        kelly_stake=f"least(greatest({kelly_expr}, 0D), {number(KELLY_CAP)})",
    )


def sector_allocation(
    spark: SparkSession, data_dir: str, rules: Strategy = Strategy()
) -> DataFrame:
    """Compute each model's monthly allocation of invested capital by sector.

    A ticker's sector comes from its earliest list entry with a non-null sector.
    """
    entries_df = read_table(spark, data_dir, "ticker_lists").dropna(
        subset=["ticker", "sector"]
    )
    sectors_df = aggregate_by(entries_df, ["ticker"], sector="min_by(sector, entry_id)")
    positions_df = with_columns(
        simulate_accounts(spark, data_dir, rules).filter("shares > 0"),
        month_start=month_start("bar_date"),
    )
    exposure_df = aggregate_by(
        positions_df,
        [*RUN_KEYS, "month_start"],
        days="count(1)",
        amount="sum(equity - cash)",
    )
    keys = ["model_name", "month_start", "sector"]
    sector_totals_df = aggregate_by(
        exposure_df.join(sectors_df, "ticker", "left").fillna("unknown", "sector"),
        keys,
        tickers_held="count(1)",
        position_days="sum(days)",
        amount="sum(amount)",
    )
    allocation_expr = safe_divide(
        "amount", "sum(amount) OVER (PARTITION BY model_name, month_start)"
    )
    return with_columns(sector_totals_df, allocation=allocation_expr).drop("amount")

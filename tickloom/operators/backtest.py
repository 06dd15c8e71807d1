"""Backtest operators that join predictions to bars and aggregate replayed runs into results."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.formulas import with_columns, number, safe_divide, aggregate_by
from tickloom.operators import replay
from tickloom.operators.bars import normalize_bar_columns, filter_tradable
from tickloom.operators.cleaning import fill_forward
from tickloom.operators.joins import salted_join
from tickloom.operators.partitions import repartition_by_input_size
from tickloom.operators.replay import (
    BREAK_EVEN_THRESHOLD,
    RUN_KEYS,
    RUN_KEYS_TICKER_FIRST,
)
from tickloom.operators.series import CUMULATIVE_FRAME, UNBOUNDED_FRAME, Series
from tickloom.operators.strategy import EXIT_REASONS, Strategy

PREDICTION_KEYS = ["ticker", "model_name", "bar_date"]
TRADE_COUNTS = ("total_trades", "winning_trades", "losing_trades")
RESULT_METRICS = (
    "final_value",
    "total_return",
    "max_drawdown",
    *TRADE_COUNTS,
    "win_rate",
)

# Number of salt buckets for joining bars to runs, to spread tickers with many models across tasks.
RUN_SALTS = 16
VOLATILITY_BARS = 20
ASSUMED_VOLATILITY = 0.02


def prepare_trading_bars(bars: DataFrame) -> DataFrame:
    """Filter deduplicated daily bars to tradable ones and add the inputs for position sizing and order fills.

    ``volatility`` is the standard deviation of the preceding returns. ``liquidity`` is the volume, forward-filled where
    none was reported (leading gaps are backfilled). Spark prunes either column when a strategy does not use it.
    """
    series = Series(
        filter_tradable(normalize_bar_columns(bars)), ["ticker"], ["bar_date"]
    )
    series = series.add(_return=f"close_price / {series.lag('close_price')} - 1")
    trailing_window = series.over(
        f"ROWS BETWEEN {VOLATILITY_BARS} PRECEDING AND 1 PRECEDING"
    )
    series = fill_forward(
        series.add(liquidity="IF(volume > 0, volume, NULL)"), ["liquidity"]
    ).add(
        volatility=f"coalesce(stddev_samp(_return) {trailing_window}, {number(ASSUMED_VOLATILITY)})",
        liquidity="coalesce(double(liquidity), 1D)",
    )
    return series.drop("_return").rows


def build_prediction_feed(
    bars: DataFrame, predictions: DataFrame, runs: DataFrame | None = None
) -> DataFrame:
    """Return every tradable bar of each run's ticker, with the run's prediction for that date, if any.

    ``runs`` defaults to the distinct (model, ticker) pairs in ``predictions``. All inputs must have unique keys.
    """
    runs = predictions.select(*RUN_KEYS).distinct() if runs is None else runs
    run_bars = salted_join(
        prepare_trading_bars(bars), runs, ["ticker"], ["bar_date"], RUN_SALTS
    )
    # A left join would also shuffle by date, so the replay would need a second shuffle to co-locate each run.
    combined_df = with_columns(run_bars, _is_bar="true").unionByName(
        predictions, allowMissingColumns=True
    )
    merge_exprs = {
        name: f"first(`{name}`, true)"
        for name in combined_df.columns
        if name not in PREDICTION_KEYS
    }
    return (
        aggregate_by(
            repartition_by_input_size(combined_df, RUN_KEYS_TICKER_FIRST),
            PREDICTION_KEYS,
            **merge_exprs,
        )
        .filter("_is_bar")
        .drop("_is_bar")
    )


def summarize_accounts(accounts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``RESULT_METRICS``, initial capital, date range and rejected order count for each replayed run."""
    totals = aggregate_by(
        accounts,
        keys,
        first_date="min(bar_date)",
        last_date="max(bar_date)",
        initial_capital="min_by(equity, bar_date)",
        final_value="max_by(equity, bar_date)",
        max_drawdown="min(drawdown)",
        total_trades="count_if(bought)",
        winning_trades=f"count_if(net_profit >= {BREAK_EVEN_THRESHOLD})",
        losing_trades=f"count_if(net_profit < {BREAK_EVEN_THRESHOLD})",
        refused_orders="count_if(refused)",
    )
    return _with_rates(totals)


def _with_rates(totals: DataFrame) -> DataFrame:
    return with_columns(
        totals,
        total_return="(final_value - initial_capital) / initial_capital",
        win_rate=safe_divide("winning_trades", "total_trades", otherwise=0),
    )


def with_results(runs: DataFrame, accounts: DataFrame, strategy: Strategy) -> DataFrame:
    """Add ``RESULT_METRICS`` to ``runs`` (one row per run). A run with no tradable bars keeps its initial capital."""
    results = runs.join(
        summarize_accounts(accounts, RUN_KEYS).select(*RUN_KEYS, *RESULT_METRICS),
        RUN_KEYS,
        "left",
    )
    return results.fillna(
        {
            **dict.fromkeys(RESULT_METRICS, 0),
            "final_value": float(strategy.initial_capital),
        }
    )


def run_accounts(feed: DataFrame, strategy: Strategy) -> DataFrame:
    """Replay a single strategy and return each run's account state at every bar."""
    return replay.accounts(feed, {0: strategy}).drop("variant")


def run_variants(feed: DataFrame, strategies: Mapping[int, Strategy]) -> DataFrame:
    """Compute the results of each run under each strategy, with the strategy ID in ``variant``."""
    return _with_rates(replay.compute_account_totals(feed, strategies))


def run_results(feed: DataFrame, strategy: Strategy) -> DataFrame:
    """Compute the results of each run under a single strategy."""
    return run_variants(feed, {0: strategy}).drop("variant")


def split_into_periods(
    feed: DataFrame, warmup_bars: int, period_bars: int
) -> DataFrame:
    """Return the bars of each run's complete periods after the warm-up, numbered in ``period``.

    A period is complete only if another bar follows it. Each run's last bar is included as period -1, so runs with no
    complete period still appear in the output.
    """
    series = Series(feed, RUN_KEYS_TICKER_FIRST, ["bar_date"])
    series = series.add(
        _offset=f"{series.position} - 1 - {warmup_bars}",
        _room=f"{series.length} - {warmup_bars}",
    )
    in_complete_period = (
        f"_offset >= 0 AND (_offset DIV {period_bars} + 1) * {period_bars} < _room"
    )
    series = series.add(
        period=f"CASE WHEN {in_complete_period} THEN _offset DIV {period_bars} WHEN _offset = _room - 1 THEN -1 END"
    )
    return series.rows.filter("period IS NOT NULL").drop("_offset", "_room")


def portfolio_values(accounts: DataFrame) -> DataFrame:
    """Compute each model's portfolio ``value`` and return ``ret`` on every ``ret_date`` where any of its runs has a bar.

    Each run contributes its latest equity, or its initial capital before its first bar. Only daily changes are summed
    across runs, which avoids forward-filling each run over the dates of the others.
    """
    run_series = Series(accounts, [*RUN_KEYS_TICKER_FIRST, "period"], ["bar_date"])
    run_series = run_series.add(
        change=f"equity - {run_series.lag('equity')}", ret_date="bar_date"
    )
    daily = aggregate_by(
        run_series.rows,
        ["model_name", "ret_date"],
        starting="count_if(change IS NULL)",
        capital="sum(IF(change IS NULL, equity, 0D))",
        gain="coalesce(sum(change), 0D)",
    )
    daily = Series(daily, ["model_name"], ["ret_date"])
    value_expr = f"sum(capital) {daily.over(UNBOUNDED_FRAME)} + sum(gain) {daily.over(CUMULATIVE_FRAME)}"
    daily = daily.add(
        runs=f"sum(starting) {daily.over(UNBOUNDED_FRAME)}", value=value_expr
    )
    return daily.result(
        "model_name",
        "ret_date",
        "runs",
        "value",
        f"{safe_divide('gain', 'value - gain', 0)} AS ret",
    )


def compound_periods(period_results: DataFrame) -> DataFrame:
    """Compound per-period results into one row per run. A null ``period`` marks a run with no periods."""
    count_exprs = {
        name: f"coalesce(sum({name}), 0)" for name in ("total_trades", "winning_trades")
    }
    totals = period_results.groupBy(*RUN_KEYS).agg(
        F.expr("count(period) AS periods"),
        F.expr("min(first_date) AS first_date"),
        F.expr("max(last_date) AS last_date"),
        (F.product(F.expr("1 + coalesce(total_return, 0D)")) - 1).alias("total_return"),
        F.expr("coalesce(min(max_drawdown), 0D) AS max_drawdown"),
        *(F.expr(f"{expr} AS {name}") for name, expr in count_exprs.items()),
    )
    return with_columns(
        totals, win_rate=safe_divide("winning_trades", "total_trades", otherwise=0)
    )


def summarize_trades(trades: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Summarize each run's trades before costs: exit reasons, gains and losses, and mean holding period."""
    gain_expr = "sum(IF(trade_return > 0, trade_return, 0D))"
    loss_expr = "sum(IF(trade_return < 0, trade_return, 0D))"
    return aggregate_by(
        trades,
        keys,
        trades="count(1)",
        closed_trades="count(exit_reason)",
        **{
            f"{reason}_exits": f"count_if(exit_reason = '{reason}')"
            for reason in EXIT_REASONS
        },
        wins="count_if(trade_return > 0)",
        gross_gain=gain_expr,
        gross_loss=loss_expr,
        summed_return=f"{gain_expr} + {loss_expr}",
        profit_factor=safe_divide(gain_expr, f"abs({loss_expr})"),
        mean_bars_held="avg(bars_held)",
    )


def top_two_tickers(results: DataFrame, order_by: str) -> DataFrame:
    """Pivot each model's top two tickers by ``order_by``, and their ``final_value``, into one row."""
    ranked_df = with_columns(
        results,
        place=f"row_number() OVER (PARTITION BY model_name ORDER BY {order_by})",
    )
    # The rank filter lets Spark keep only two rows per model in each task before the shuffle.
    return aggregate_by(
        ranked_df.filter("place <= 2"),
        ["model_name"],
        **{
            f"top_ticker_{rank}": f"max(IF(place = {rank}, ticker, NULL))"
            for rank in (1, 2)
        },
        **{
            f"final_value_{rank}": f"max(IF(place = {rank}, final_value, NULL))"
            for rank in (1, 2)
        },
    )

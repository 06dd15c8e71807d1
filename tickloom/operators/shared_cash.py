"""Backtest a whole universe in one account, with shared cash and a limit on open positions.

Only position allocation must run sequentially by date, and its input is small. A trade's exit is independent of other
trades, so exits are precomputed per run. With a limit of n positions, only a date's top n signals can be accepted, even
if they include every ticker already held. Each account's task therefore processes at most n rows per date, regardless
of universe size.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickloom.functions.arrow import sort_rows
from tickloom.functions.formulas import with_columns, number, aggregate_by
from tickloom.operators.partitions import repartition_by_input_size
from tickloom.operators.replay import RUN_KEYS, with_returns
from tickloom.operators.series import PRECEDING_FRAME, CUMULATIVE_FRAME, Series
from tickloom.operators.strategy import Strategy, exit_rule
from tickloom.sources.workspace import materialize

ACCOUNT_KEYS = ["model_name", "max_positions"]
SIGNAL_KEYS = [*RUN_KEYS, "entry_date"]


def signal_bars(feed: DataFrame, strategy: Strategy) -> DataFrame:
    """Materialize the prices and signals that a shared account needs from a feed."""
    if (
        strategy.sizing == "one_share"
        or strategy.refuse_uncovered
        or strategy.min_cash is not None
        or strategy.market_impact
    ):
        raise ValueError(
            "A shared account stakes shares of its cash, with no check of cover and no market impact"
        )
    price_exprs = [
        "double(open_price) AS open_price",
        "double(close_price) AS close_price",
    ]
    entry_expr = f"{strategy.entry_formula} AND {strategy.stake_formula} != 0 AS enters"
    signal_exprs = [
        entry_expr,
        f"{strategy.exit_formula} AS reverses",
        f"{strategy.stake_formula} AS stake",
    ]
    return materialize(
        feed.selectExpr(
            *RUN_KEYS, "bar_date", *price_exprs, "prediction_proba", *signal_exprs
        )
    )


def _collect_run_bars(bars: DataFrame, signals: DataFrame) -> DataFrame:
    """Collect a sorted ``bars`` array for each run that appears in ``signals``."""
    bars_expr = "sort_array(collect_list(struct(bar_date, open_price, close_price, enters, reverses)))"
    # Avoid a semi join: Spark would push it below the repartition and use the session's shuffle partitions.
    return aggregate_by(
        repartition_by_input_size(bars, RUN_KEYS).join(
            signals.select(*RUN_KEYS).distinct(), RUN_KEYS
        ),
        RUN_KEYS,
        bars=bars_expr,
    )


def _select_candidate_signals(
    bars: DataFrame, strategy: Strategy, max_positions: int
) -> DataFrame:
    """Select the top signals per model and date, each with its prospective trade and holding-period bars (``held``)."""
    window_spec = (
        "PARTITION BY model_name, bar_date ORDER BY prediction_proba DESC, ticker"
    )
    top_signals = with_columns(
        bars.filter("enters"), turn=f"row_number() OVER ({window_spec})"
    ).filter(f"turn <= {max_positions}")
    top_signals = top_signals.selectExpr(
        *RUN_KEYS,
        "bar_date AS entry_date",
        "close_price AS entry_close",
        "turn",
        "stake",
    )
    runs = with_columns(_collect_run_bars(bars, top_signals), dates="bars.bar_date")

    def get_setting_literal(name: str) -> str:
        return number(getattr(strategy, name))

    exit_expr = exit_rule(
        "bar.close_price", "entry_close", "bar.reverses", "age + 1", get_setting_literal
    )
    trades = with_columns(
        top_signals.join(runs, RUN_KEYS), entry="int(array_position(dates, entry_date))"
    )
    trades = with_columns(
        trades,
        later=f"slice(bars, entry + 1, {strategy.max_hold_period or 'size(bars)'})",
    )
    trades = with_columns(
        trades,
        length=f"int(array_position(transform(later, (bar, age) -> {exit_expr} IS NOT NULL), true))",
    )
    trades = with_columns(
        trades,
        buy="get(later, 0)",
        sale="IF(length > 0, get(bars, entry + length), NULL)",
    )
    return with_columns(
        trades, held="IF(length > 0, slice(later, 1, length), later)"
    ).selectExpr(
        *SIGNAL_KEYS,
        "turn",
        "stake",
        "entry_close",
        "coalesce(try_element_at(held, -1).bar_date, entry_date) AS held_until",
        "buy.bar_date AS buy_date",
        f"buy.open_price * {number(1 + strategy.slippage)} * {number(1 + strategy.commission)} AS unit_cost",
        "sale.bar_date AS sell_date",
        f"sale.open_price * {number(1 - strategy.slippage)} * {number(1 - strategy.commission)} AS unit_proceeds",
        "held",
    )


def _allocate_positions(signals: pa.Table, capital: float) -> pa.Table:
    """Return the signals accepted within an account's position limit, with their order sizes in shares."""
    signals = sort_rows(signals, ["entry_date", "turn"])
    cash, open_positions, pending_fills, shares_by_index = capital, {}, [], {}
    for index, signal in enumerate(signals.to_pylist()):
        if signal["turn"] == 1:
            while pending_fills and pending_fills[0][0] <= signal["entry_date"]:
                cash += heapq.heappop(pending_fills)[1]
            open_positions = {
                ticker: held_until
                for ticker, held_until in open_positions.items()
                if held_until >= signal["entry_date"]
            }
        if (
            len(open_positions) < signal["max_positions"]
            and signal["ticker"] not in open_positions
        ):
            open_positions[signal["ticker"]] = signal["held_until"]
            shares_by_index[index] = signal["stake"] * cash / signal["entry_close"]
            if signal["buy_date"]:
                heapq.heappush(
                    pending_fills,
                    (signal["buy_date"], -shares_by_index[index] * signal["unit_cost"]),
                )
            if signal["sell_date"]:
                heapq.heappush(
                    pending_fills,
                    (
                        signal["sell_date"],
                        shares_by_index[index] * signal["unit_proceeds"],
                    ),
                )
    accepted_signals = signals.select([*SIGNAL_KEYS, "max_positions"]).take(
        np.int64(list(shares_by_index))
    )
    return accepted_signals.append_column(
        "shares", pa.array(shares_by_index.values(), pa.float64())
    )


def shared_trades(
    bars: DataFrame, strategy: Strategy, position_limits: Sequence[int]
) -> DataFrame:
    """Simulate the trades for each model and position limit, given the output of ``signal_bars``.

    On each date, pending orders are filled first. Signals from runs with no open position then take the available
    slots, ordered by descending probability and then by ticker, and all are sized from the same cash balance. A trade
    occupies its slot from its entry signal through its exit signal, or through its ticker's last bar.
    """
    if not position_limits or min(position_limits) < 1:
        raise ValueError("An account needs room for at least one position")
    candidates_df = materialize(
        _select_candidate_signals(bars, strategy, max(position_limits))
    )
    capital = float(strategy.initial_capital)
    signals = with_columns(
        candidates_df.drop("held"),
        max_positions=f"explode(array({', '.join(map(str, set(position_limits)))}))",
    )
    schema = signals.selectExpr(
        *SIGNAL_KEYS, "max_positions", "double(NULL) AS shares"
    ).schema
    accepted_df = signals.groupBy(ACCOUNT_KEYS).applyInArrow(
        lambda group: _allocate_positions(group, capital), schema
    )
    return accepted_df.join(candidates_df.drop("turn", "stake"), SIGNAL_KEYS)


def shared_accounts(
    bars: DataFrame,
    trades: DataFrame,
    strategy: Strategy,
    position_limits: Sequence[int],
) -> DataFrame:
    """Compute each account's positions, signals, cash, equity and drawdown on every date any of its runs has a bar.

    Trades are converted to daily deltas and summed cumulatively, which avoids forward-filling positions across dates
    on which their ticker has no bar.
    """
    signal_counts_df = aggregate_by(
        bars, ["model_name", "bar_date"], signals="count_if(enters)"
    )
    holdings_df = trades.selectExpr("*", "posexplode(held) AS (age, bar)")
    value_delta_expr = "shares * (bar.close_price - coalesce(get(held, age - 1).close_price, 0)) AS invested"
    sale_exprs = [
        "shares * unit_proceeds AS paid_in",
        "-shares * element_at(held, -1).close_price AS invested",
    ]
    deltas_df = with_columns(
        signal_counts_df,
        max_positions=f"explode(array({', '.join(map(str, set(position_limits)))}))",
    )
    for events_df in (
        trades.selectExpr(*ACCOUNT_KEYS, "entry_date AS bar_date", "1 AS entries"),
        trades.selectExpr(*ACCOUNT_KEYS, "held_until AS bar_date", "1 AS leaving"),
        trades.dropna(subset="buy_date").selectExpr(
            *ACCOUNT_KEYS, "buy_date AS bar_date", "-shares * unit_cost AS paid_in"
        ),
        # Entry signals do not count while the run has an open position.
        holdings_df.selectExpr(
            *ACCOUNT_KEYS,
            "bar.bar_date",
            value_delta_expr,
            "-int(bar.enters) AS signals",
        ),
        trades.dropna(subset="sell_date").selectExpr(
            *ACCOUNT_KEYS, "sell_date AS bar_date", *sale_exprs
        ),
    ):
        deltas_df = deltas_df.unionByName(events_df, allowMissingColumns=True)
    sum_exprs = {
        name: f"coalesce(sum({name}), 0)"
        for name in ("signals", "entries", "leaving", "paid_in", "invested")
    }
    series = Series(
        aggregate_by(deltas_df, [*ACCOUNT_KEYS, "bar_date"], **sum_exprs),
        ACCOUNT_KEYS,
        ["bar_date"],
    )
    series = series.add(
        cash=f"{number(strategy.initial_capital)} + sum(paid_in) {series.over(CUMULATIVE_FRAME)}"
    )
    equity_df = series.result(
        *ACCOUNT_KEYS,
        "bar_date",
        f"int(sum(entries) {series.over(CUMULATIVE_FRAME)} - coalesce(sum(leaving) {series.over(PRECEDING_FRAME)}, 0)) AS positions",
        "int(entries) AS entries",
        "signals - entries AS skipped_entries",
        "cash",
        f"cash + sum(invested) {series.over(CUMULATIVE_FRAME)} AS equity",
    )
    return with_returns(equity_df, ACCOUNT_KEYS)

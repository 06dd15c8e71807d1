"""Trade replay over intraday histories of any length.

A segment may start while a trade from an earlier segment is still open, which *blocks* its first bars. The maximum
holding period bounds the number of blocked bars, so there are only a few possible start states. For each of them, every
segment of a long history computes how many bars it would block in the next segment. Chaining these small transition
tables resolves the actual start states, after which all segments generate their trades in parallel.

Within a segment, a reversal bar with no entry signal is a *reset point*: the position is flat there regardless of the
start state. Segments are split at such bars into short *chunks* (the ``stretch`` column), each of which is collected
into an array and folded independently.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.folds import StateSchema, Transition
from tickloom.functions.formulas import with_columns, number, aggregate_by
from tickloom.operators.replay import TRADE_RETURN
from tickloom.operators.series import (
    PRECEDING_FRAME,
    CUMULATIVE_FRAME,
    Series,
    cut_series,
)
from tickloom.operators.strategy import Strategy, exit_reason, exit_rule

# Builds the SQL prediction expression for a series of bars: 1 for up, 0 for down.
SignalRule = Callable[[Series], str]

CHUNK_BARS = 2048
# The latest entry or exit in a chunk, and the number of trades entered in the chunk so far.
TRADE_STATE = StateSchema(
    holding="boolean",
    trades="bigint",
    bar_no="int",
    ts="timestamp_ntz",
    close="double",
    exit_rule="int",
)
# The fold starts as if a trade had exited on the segment's last blocked bar.
INITIAL_TRADE_STATE = TRADE_STATE.of(holding="false", trades="0", bar_no="blocked")
SEGMENT_START_STATE = StateSchema(_segment="int", blocked="int", trades_before="bigint")


def momentum_signal(period: int) -> SignalRule:
    """Build a signal that predicts up when the close exceeds the close ``period`` bars earlier."""
    return lambda series: f"IF(close_price > {series.lag('close_price', period)}, 1, 0)"


def _build_transition(strategy: Strategy) -> Transition:
    def trade_transition(state: str) -> tuple[str, str]:
        exit_rule_expr = exit_rule(
            close="step.close",
            entry_close=f"{state}.close",
            reversal="step.reversal",
            bars_held=f"step.bar_no - {state}.bar_no",
            setting=lambda name: number(getattr(strategy, name)),
        )
        bar_fields = {name: f"step.{name}" for name in ("bar_no", "ts", "close")}
        exit_state = TRADE_STATE.of(
            holding="false",
            trades=f"{state}.trades",
            exit_rule=exit_rule_expr,
            **bar_fields,
        )
        entry_state = TRADE_STATE.of(
            holding="true", trades=f"{state}.trades + 1", **bar_fields
        )
        should_enter = f"step.entry AND step.bar_no > {state}.bar_no"
        return (
            f"IF({state}.holding, {exit_rule_expr} IS NOT NULL, {should_enter})",
            f"IF({state}.holding, {exit_state}, {entry_state})",
        )

    return trade_transition


def _chunk_bars(series: Series, strategy: Strategy) -> DataFrame:
    """Collect the ``bars`` of each chunk. A segment's trailing overlap bars can close a trade but cannot open one."""
    # Leading overlap bars get a null ``bar_no`` and are filtered out.
    first_owned_row = (
        f"first(IF({series.owned}, _row, NULL), true) {series.over(CUMULATIVE_FRAME)}"
        if series.is_cut
        else "1"
    )
    series = series.add(
        bar_no=f"_row - {first_owned_row} + 1",
        entry=f"{series.owned} AND {strategy.entry_formula}",
        reversal=strategy.exit_formula,
    )
    reset_bar_no = f"IF(bar_no > {strategy.max_hold_period} AND reversal AND NOT entry, bar_no, NULL)"
    series = series.add(
        stretch=f"coalesce(max({reset_bar_no}) {series.over(PRECEDING_FRAME)} DIV {CHUNK_BARS} + 1, 0)"
    )
    return aggregate_by(
        series.rows.filter("bar_no IS NOT NULL"),
        [*series.segment_keys, "stretch"],
        own_bars=f"count_if({series.owned})",
        bars="sort_array(collect_list(struct(bar_no, ts, double(close_price) AS close, entry, reversal)))",
    )


def _compute_segment_start_states(chunks: DataFrame, strategy: Strategy) -> DataFrame:
    """Compute the ``SEGMENT_START_STATE`` for each segment of the long histories."""
    # Only a segment's first chunk depends on the blocked bar count, so the other chunks are folded just once.
    blocked_counts = f"sequence(0, {strategy.max_hold_period})"
    final_state = TRADE_STATE.last(
        "bars", INITIAL_TRADE_STATE, _build_transition(strategy)
    )
    folded_df = with_columns(
        chunks,
        endings=f"transform(IF(stretch = 0, {blocked_counts}, array(0)), blocked -> {final_state})",
        last_bar="element_at(bars, -1).bar_no",
    )
    outcomes = aggregate_by(
        with_columns(
            with_columns(folded_df, blocked=f"explode({blocked_counts})"),
            ending="endings[IF(stretch = 0, blocked, 0)]",
        ),
        ["ticker", "_segment", "blocked"],
        trades="sum(ending.trades)",
        blocks="int(greatest(max(IF(ending.holding, last_bar, ending.bar_no)) - sum(own_bars), 0))",
    )
    transition_table = "sort_array(collect_list(struct(blocked, trades, blocks)))"
    segments = aggregate_by(outcomes, ["ticker", "_segment"], outcomes=transition_table)
    histories = aggregate_by(
        segments,
        ["ticker"],
        segments="sort_array(collect_list(struct(_segment, outcomes)))",
    )

    def segment_transition(state: str) -> tuple[str, str]:
        outcome = f"step.outcomes[{state}.blocked]"
        trade_count = f"{state}.trades_before + {outcome}.trades"
        return "true", SEGMENT_START_STATE.of(
            _segment="step._segment + 1",
            blocked=f"{outcome}.blocks",
            trades_before=trade_count,
        )

    initial_state = SEGMENT_START_STATE.of(_segment="0", blocked="0", trades_before="0")
    return histories.selectExpr(
        "ticker",
        f"inline({SEGMENT_START_STATE.history('segments', initial_state, segment_transition)})",
    )


def intraday_trades(
    bars: DataFrame, signal: SignalRule, lookback: int, strategy: Strategy
) -> DataFrame:
    """Replay trades on bars that are unique by ticker and ``ts``. The signal may use up to ``lookback`` preceding bars."""
    if strategy.max_hold_period is None:
        raise ValueError("An intraday replay needs a holding limit")
    series = cut_series(
        bars, ["ticker"], ["ts"], lookback, lookahead=strategy.max_hold_period
    )
    chunks = _chunk_bars(series.with_row_numbers(prediction=signal(series)), strategy)
    if series.is_cut:
        # Safe to broadcast: there is one start state per segment, and ``cut_series`` bounds the segment count.
        start_states = F.broadcast(
            _compute_segment_start_states(chunks.filter("_long"), strategy)
        )
        chunks = chunks.join(start_states, ["ticker", "_segment"], "left").fillna(
            0, ["blocked", "trades_before"]
        )
    else:
        chunks = with_columns(chunks, blocked="0", trades_before="0L")

    events = with_columns(
        chunks,
        entry=TRADE_STATE.history(
            "bars", INITIAL_TRADE_STATE, _build_transition(strategy)
        ),
    )
    events = with_columns(events, exit="slice(entry, 2, size(entry))")
    pairs = events.selectExpr(
        *series.segment_keys, "trades_before", "inline(arrays_zip(entry, exit))"
    )
    trade_series = Series(
        pairs.filter("entry.holding"), series.segment_keys, ["entry.bar_no"]
    )
    trades_df = trade_series.result(
        "ticker",
        f"trades_before + {trade_series.position} AS trade_no",
        "entry.ts AS entry_ts",
        "entry.close AS entry_close",
        "exit.ts AS exit_ts",
        "exit.close AS exit_close",
        f"{exit_reason('exit.exit_rule')} AS exit_reason",
        "exit.bar_no - entry.bar_no AS bars_held",
    )
    return with_columns(trades_df, trade_return=TRADE_RETURN)

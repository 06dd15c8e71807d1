"""Missing value imputation and deduplication for bars."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tickloom.functions.formulas import all_not_null, with_columns, aggregate_by
from tickloom.operators.bars import DAILY_VALUES, OHLCV, deduplicate_by_arrival
from tickloom.operators.series import Series, cut_series


def _fill(
    series: Series, columns: Sequence[str], preferred_side: str, fallback_side: str
) -> Series:
    fill_exprs = {
        name: f"coalesce({name}, {name}_{preferred_side}, {name}_{fallback_side})"
        for name in columns
    }
    temp_columns = [
        f"{name}_{side}" for name in columns for side in (preferred_side, fallback_side)
    ]
    return series.add_nearest(columns).add(**fill_exprs).drop(*temp_columns)


def fill_forward(series: Series, columns: Sequence[str]) -> Series:
    """Forward-fill nulls. Leading nulls are filled with the first non-null value."""
    return _fill(series, columns, "before", "after")


def fill_backward(series: Series, columns: Sequence[str]) -> Series:
    """Backward-fill nulls. Trailing nulls are filled with the last non-null value."""
    return _fill(series, columns, "after", "before")


def interpolate(series: Series, columns: Sequence[str]) -> Series:
    """Linearly interpolate nulls by row position. Leading nulls are kept and trailing nulls are forward-filled."""
    point_exprs = {
        f"_{name}": f"IF({name} IS NULL, NULL, struct(_position AS x, double({name}) AS y))"
        for name in columns
    }
    fill_exprs = {}
    for name in columns:
        left, right = f"_{name}_before", f"_{name}_after"
        interpolated = f"{left}.y + ({right}.y - {left}.y) * (_position - {left}.x) / ({right}.x - {left}.x)"
        fill_exprs[name] = f"coalesce(double({name}), {interpolated}, {left}.y)"
    temp_columns = [
        f"{point}{suffix}"
        for point in point_exprs
        for suffix in ("", "_before", "_after")
    ]
    series = (
        series.add(_position=series.position)
        .add(**point_exprs)
        .add_nearest(list(point_exprs))
    )
    return series.add(**fill_exprs).drop("_position", *temp_columns)


FILL_METHODS = {
    "forward_fill": fill_forward,
    "backward_fill": fill_backward,
    "interpolate": interpolate,
}


def fill_gaps(series: Series, columns: Sequence[str], method: str) -> Series:
    """Fill nulls using one of ``FILL_METHODS``."""
    if method not in FILL_METHODS:
        raise ValueError(
            f"Unknown fill method {method!r}; choose from {', '.join(FILL_METHODS)}"
        )
    return FILL_METHODS[method](series, columns)


def fill_and_deduplicate(
    df: DataFrame,
    method: str,
    time: str = "ts",
    arrival: str = "msg_id",
    columns: Sequence[str] = OHLCV,
) -> DataFrame:
    """Fill nulls in each ticker's records, then keep the earliest arrival per timestamp.

    Filling runs first, so a correction dropped as a duplicate can still supply a value.
    """
    records = aggregate_by(
        df, ["ticker", time, arrival], **{name: f"first({name})" for name in columns}
    )
    series = fill_gaps(
        cut_series(records, ["ticker"], [time, arrival], lookback=1), columns, method
    )
    series = series.add(_repeat=f"{series.lag(time)} <=> {time}")
    return (
        series.result("ticker", time, arrival, *columns, "_repeat")
        .filter("NOT _repeat")
        .drop("_repeat")
    )


def drop_incomplete_bars(bars: DataFrame) -> DataFrame:
    """Keep the first complete daily bar per ticker and date. ``adj_close`` is optional for tickers that never have it."""
    flagged_bars = with_columns(
        bars, complete=all_not_null(OHLCV), adjusted="adj_close IS NOT NULL"
    )
    candidates = deduplicate_by_arrival(
        flagged_bars, ["ticker", "bar_date", "complete", "adjusted"], "row_id"
    )
    candidates = with_columns(
        candidates, ever_adjusted="bool_or(adjusted) OVER (PARTITION BY ticker)"
    )
    complete_bars = candidates.filter("complete AND adjusted = ever_adjusted")
    return complete_bars.select("ticker", "bar_date", "row_id", *DAILY_VALUES)

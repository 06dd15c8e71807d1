"""Rolling and exponentially weighted statistics over a ``Series``, built on native window functions."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tickloom.functions.formulas import number
from tickloom.operators.series import CUMULATIVE_FRAME, Series

# (column name, window width in rows)
TrailingWindow = tuple[str, int]
# (offset, width) of the non-overlapping subwindows that cover a window, most recent first.
Subwindows = list[tuple[int, int]]
WindowRule = Callable[[Column], Column]

MAX_SUBWINDOWS = 7
MAX_CHUNK_ROWS = 2048
# exp(-745) is the smallest positive double; weights within exp(+/-230) leave headroom for the values they scale.
UNDERFLOW_EXPONENT = 745
WEIGHT_EXPONENT = 230


def add_rolling(
    series: Series,
    means: Mapping[str, TrailingWindow] | None = None,
    stddevs: Mapping[str, TrailingWindow] | None = None,
) -> Series:
    """Add rolling means and sample standard deviations. Windows that are incomplete or contain a null yield null.

    Spark re-evaluates a sliding frame for every row. To avoid that, each window is merged recursively from a few
    lagged subwindows, so a 252-row window costs about a dozen lookups. Unlike subtracting cumulative sums, merging
    loses no precision, and constant values give a standard deviation of exactly 0.
    """
    means, stddevs = means or {}, stddevs or {}
    stddev_columns = {column for column, _ in stddevs.values()}
    temp_columns = []
    for level in _plan_window_levels([*means.values(), *stddevs.values()]):
        lag_exprs, moment_exprs = {}, {}
        for (column, width), subwindows in level.items():
            for offset, size in subwindows[1:]:
                lag_exprs[_mean(column, size, offset)] = series.lag(
                    _mean(column, size), offset
                )
                if column in stddev_columns and size > 1:
                    lag_exprs[_squared_deviations_expr(column, size, offset)] = (
                        series.lag(_squared_deviations_expr(column, size), offset)
                    )
            moment_exprs |= _merge_moments(
                column, width, subwindows, column in stddev_columns
            )
        series = series.add(**lag_exprs).add(**moment_exprs).drop(*lag_exprs)
        temp_columns += moment_exprs
    results = {name: _mean(*window) for name, window in means.items()}
    results |= {
        name: f"sqrt(try_divide({_squared_deviations_expr(*window)}, {window[1] - 1}))"
        for name, window in stddevs.items()
    }
    return series.add(**results).drop(*temp_columns)


def _plan_window_levels(
    windows: Sequence[TrailingWindow],
) -> list[dict[TrailingWindow, Subwindows]]:
    """Group windows and their subwindows into levels, each depending only on earlier levels."""
    levels, level_by_window = defaultdict(dict), {}

    def assign_level(column: str, width: int) -> int:
        if width > 1 and (column, width) not in level_by_window:
            min_size = math.ceil(width / MAX_SUBWINDOWS)
            divisors = [size for size in range(min_size, width) if width % size == 0]
            size = min(
                divisors,
                key=lambda size: (column, size) not in level_by_window,
                default=min_size,
            )
            subwindows = [
                (offset, min(size, width - offset)) for offset in range(0, width, size)
            ]
            level_by_window[column, width] = 1 + max(
                assign_level(column, size) for _, size in subwindows
            )
            levels[level_by_window[column, width]][column, width] = subwindows
        return level_by_window.get((column, width), 0)

    for column, width in sorted(windows):
        if width < 1:
            raise ValueError(f"A window needs at least one row, not {width}")
        assign_level(column, width)
    return [levels[level] for level in sorted(levels)]


def _mean(column: str, width: int, offset: int = 0) -> str:
    return (
        f"double({column})"
        if (width, offset) == (1, 0)
        else f"_mean_{column}_{width}_{offset}"
    )


def _squared_deviations_expr(column: str, width: int, offset: int = 0) -> str:
    """Return the column name for a window's sum of squared deviations, or a zero literal for a single-row window."""
    return "0D" if width == 1 else f"_squares_{column}_{width}_{offset}"


def _merge_moments(
    column: str, width: int, subwindows: Subwindows, include_squares: bool
) -> dict[str, str]:
    """Build SQL that merges subwindow moments, centred on the latest subwindow's mean for numerical stability."""
    latest_mean = _mean(column, subwindows[0][1])
    deltas = [
        (size, f"({_mean(column, size, offset)} - {latest_mean})")
        for offset, size in subwindows[1:]
    ]
    weighted_deltas = [
        delta if size == 1 else f"{size} * {delta}" for size, delta in deltas
    ]
    total = f"({' + '.join(weighted_deltas)})"
    moment_exprs = {_mean(column, width): f"{latest_mean} + {total} / {width}"}
    if include_squares:
        within_terms = [
            _squared_deviations_expr(column, size, offset)
            for offset, size in subwindows
            if size > 1
        ]
        between_terms = [
            f"{term} * {delta}" for term, (_, delta) in zip(weighted_deltas, deltas)
        ]
        moment_exprs[_squared_deviations_expr(column, width)] = (
            f"{' + '.join([*within_terms, *between_terms])} - {total} * {total} / {width}"
        )
    return moment_exprs


def decay_lookback(decay: float) -> int:
    """Return the number of rows after which an input's weight underflows to 0 in double precision."""
    return math.ceil(UNDERFLOW_EXPONENT / -math.log(decay))


def add_decayed_sums(series: Series, /, **sums: tuple[str, float]) -> Series:
    """Add ``y = decay * (previous y) + value`` for each ``name=(value, decay)``, treating null values as 0.

    The recurrence unrolls to a cumulative sum of ``value / decay^row``, rescaled by ``decay^row``. To keep the weights
    from overflowing, the sum restarts for each chunk of rows, and the decayed totals of earlier chunks are added
    back. A segmented series requires a lookback of ``decay_lookback(decay)``.
    """
    min_decay = min(decay for _, decay in sums.values())
    chunk_size = max(
        1, min(MAX_CHUNK_ROWS, int(2 * WEIGHT_EXPONENT / -math.log(min_decay)))
    )
    chunk_column = f"_stretch_{chunk_size}"
    offset_column = f"_step_{chunk_size}"
    if chunk_column not in series.order:
        series = series.with_row_numbers()
        series = series.add(
            **{
                chunk_column: f"(_row - 1) DIV {chunk_size}",
                offset_column: f"pmod(_row - 1, {chunk_size})",
            }
        )
        # Order by chunk first so that windows within and across chunks share one sort.
        series = replace(series, order=[chunk_column, *series.order])
    chunk_series = Series(
        series.rows,
        [*series.segment_keys, chunk_column],
        [name for name in series.order if name != chunk_column],
    )

    weights, partial_sums, full_sums = {}, {}, {}
    for name, (value, decay) in sums.items():
        rate = number(-math.log(decay))
        weight_column = f"_weight_{name}"
        weights[weight_column] = f"exp({rate} * ({offset_column} - {chunk_size // 2}))"
        partial_sums[name] = (
            f"sum(coalesce({value}, 0D) * {weight_column}) {chunk_series.over(CUMULATIVE_FRAME)} / {weight_column}"
        )
        decayed_totals = []
        for lag_rows in range(0, decay_lookback(decay), chunk_size):
            frame = series.over(
                f"ROWS BETWEEN UNBOUNDED PRECEDING AND {lag_rows + 1} PRECEDING"
            )
            chunk_total = f"last(IF({offset_column} = {chunk_size - 1}, {name}, NULL), true) {frame}"
            decayed_totals.append(
                f"{number(decay**lag_rows)} * coalesce({chunk_total}, 0D)"
            )
        full_sums[name] = (
            f"{name} + {number(decay ** (chunk_size // 2 + 1))} / {weight_column} * ({' + '.join(decayed_totals)})"
        )
    return series.add(**weights).add(**partial_sums).add(**full_sums).drop(*weights)


def add_window_rules(
    series: Series, column: str, rules: Mapping[str, tuple[int, WindowRule]]
) -> Series:
    """Add custom rolling aggregations, specified as ``name: (width, rule)``.

    A rule reduces an array of the last ``width`` values, oldest first, to a number. Incomplete windows yield null.
    """
    window_exprs = {
        f"_last_{width}": f"collect_list({column}) {series.trailing(width)}"
        for width, _ in rules.values()
    }
    results = {}
    for name, (width, rule) in rules.items():
        complete_window = F.expr(
            f"IF(size(_last_{width}) = {width}, _last_{width}, NULL)"
        )
        results[name] = F.when(
            complete_window.isNotNull(), rule(complete_window).cast("double")
        )
    return replace(
        series, rows=series.add(**window_exprs).rows.withColumns(results)
    ).drop(*window_exprs)


def numpy_rule(function: Callable[[np.ndarray], np.ndarray]) -> WindowRule:
    """Wrap a NumPy function as an Arrow UDF. It must reduce a matrix with one window per row to one number per row."""

    def apply(windows: pa.Array) -> pa.Array:
        valid_mask = windows.is_valid().to_numpy(zero_copy_only=False)
        results = np.full(len(windows), np.nan)
        if valid_mask.any():
            results[valid_mask] = function(
                windows.flatten()
                .to_numpy(zero_copy_only=False)
                .reshape(valid_mask.sum(), -1)
            )
        return pa.array(results, from_pandas=True)

    return F.arrow_udf(apply, "double")

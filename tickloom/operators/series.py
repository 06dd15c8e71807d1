"""Skew-resistant window functions over ordered series of any length.

A window sends all rows of a series to one task. That is fine for daily data, with one row per date, but one intraday
instrument can make up a third of a table. ``cut_series`` therefore splits long series into parallel segments:

* Hash-sampled rows serve as range boundaries. They divide a long series into *cells* of similar row count, regardless
  of how its rows are distributed over time. Consecutive cells form a *segment*.
* Rows are counted per cell, so a segment replicates only the neighbouring cells that its window frames overlap.
* Unbounded calculations (running totals, the last non-null value) are aggregated per cell and broadcast to segments.

Results match those of a single window over the whole series. Operators use the same ``Series`` API whether or not the
data is segmented.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.formulas import with_columns, aggregate_by
from tickloom.session import get_size_limit
from tickloom.sources.workspace import materialize

SEGMENT_ROWS = 40_000
CELLS_PER_SEGMENT = 16
LONG_SERIES_SAMPLES = 24
# Caps the size of every table this module broadcasts: larger inputs produce larger cells rather than more cells.
MAX_SAMPLES = 500_000

CUMULATIVE_FRAME = "ROWS UNBOUNDED PRECEDING"
PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


@dataclass(frozen=True)
class Series:
    """A DataFrame with one series per value of ``keys``. Values of ``order`` must be unique within a series.

    Construct it directly for series of bounded length and use ``cut_series`` otherwise. Rows for which the ``owned``
    predicate is false only serve as window input for other rows and are excluded from the result.
    """

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    owned: str = "true"
    # Whether any series has more than one segment.
    is_cut: bool = False

    @property
    def segment_keys(self) -> list[str]:
        """The window partition columns."""
        return [*self.keys, "_long", "_segment"] if self.is_cut else list(self.keys)

    @property
    def position(self) -> str:
        """SQL expression for the 1-based row number within the whole series."""
        offset = (
            f"first(_rows_before) {self.over(CUMULATIVE_FRAME)}"
            if self.is_cut
            else "0L"
        )
        return f"({offset} + row_number() {self.over()})"

    @property
    def length(self) -> str:
        """SQL expression for the row count of the whole series."""
        count_expr = f"count(1) {self.over(UNBOUNDED_FRAME)}"
        return f"coalesce(_length, {count_expr})" if self.is_cut else count_expr

    def over(self, frame: str = "") -> str:
        """Return the ``OVER`` clause for a window within a segment."""
        return f"OVER (PARTITION BY {', '.join(self.segment_keys)} ORDER BY {', '.join(self.order)} {frame})"

    def trailing(self, width: int) -> str:
        """Return the ``OVER`` clause for the last ``width`` rows, including the current row."""
        return self.over(f"ROWS {width - 1} PRECEDING")

    def lag(self, value: str, offset: int = 1) -> str:
        """Return a SQL expression for the value ``offset`` rows before the current row."""
        return f"lag({value}, {offset}) {self.over()}"

    def lead(self, value: str, offset: int = 1) -> str:
        """Return a SQL expression for the value ``offset`` rows after the current row."""
        return f"lead({value}, {offset}) {self.over()}"

    def add(self, /, **exprs: str) -> Series:
        """Add or replace columns. Window expressions in the same call share one pass over the rows."""
        return replace(self, rows=with_columns(self.rows, **exprs))

    def drop(self, *columns: str) -> Series:
        """Remove columns."""
        return replace(self, rows=self.rows.drop(*columns)) if columns else self

    def with_row_numbers(self, /, **exprs: str) -> Series:
        """Add the given expressions and, if missing, ``_row``: the 1-based row number within the segment."""
        missing = (
            {}
            if "_row" in self.rows.columns
            else {"_row": f"row_number() {self.over()}"}
        )
        return self.add(**missing, **exprs)

    def trim(self, lookback: int) -> Series:
        """Drop rows that precede the owned rows by more than ``lookback`` rows."""
        if self.owned == "true":
            return self
        in_lookback = f"bool_or({self.owned}) {self.over(f'ROWS BETWEEN UNBOUNDED PRECEDING AND {lookback} FOLLOWING')}"
        return replace(
            self,
            rows=with_columns(self.rows, _near=in_lookback)
            .filter("_near")
            .drop("_near"),
        )

    def add_running_total(
        self, name: str, value: str, total: str | None = None
    ) -> Series:
        """Add a column's cumulative sum and, optionally, its sum over the whole series as ``total``."""
        running_sum = f"sum({value}) {self.over(CUMULATIVE_FRAME)}"
        total_sum = f"sum({value}) {self.over(UNBOUNDED_FRAME)}"
        series = self
        if self.is_cut:
            cells = self._cells(_sum=f"sum({value})")
            series = self._carry(
                cells,
                {
                    "_earlier": f"sum(_sum) {cells.over(PRECEDING_FRAME)}",
                    "_whole": f"sum(_sum) {cells.over(UNBOUNDED_FRAME)}",
                },
            )
            prefix_sum = f"first(IF(_owned, coalesce(_earlier, 0), NULL), true) {self.over(CUMULATIVE_FRAME)}"
            running_sum = f"{prefix_sum} + sum(IF(_owned, coalesce({value}, 0), 0)) {self.over(CUMULATIVE_FRAME)}"
            total_sum = f"coalesce(_whole, {total_sum})"
        exprs = {
            name: f"coalesce({running_sum}, 0)",
            **({total: total_sum} if total else {}),
        }
        return series.add(**exprs).drop("_earlier", "_whole")

    def add_earlier_max(self, name: str, value: str) -> Series:
        """Add the maximum of a column over all preceding rows of the series."""
        max_expr = f"max({value}) {self.over(PRECEDING_FRAME)}"
        if not self.is_cut:
            return self.add(**{name: max_expr})
        cells = self._cells(**{name: f"max({value})"})
        joined = self._carry(
            cells, {name: f"max({name}) {cells.over(PRECEDING_FRAME)}"}
        )
        return joined.add(**{name: f"greatest({name}, {max_expr})"})

    def add_nearest(self, columns: Sequence[str]) -> Series:
        """Add ``<column>_before`` and ``<column>_after``: the previous and next non-null values, at any distance."""
        lookups = [
            (name, side, func)
            for name in columns
            for side, func in (("before", "lag"), ("after", "lead"))
        ]
        nearest_exprs = {
            f"{name}_{side}": f"{func}({name}) IGNORE NULLS {self.over()}"
            for name, side, func in lookups
        }
        if not self.is_cut:
            return self.add(**nearest_exprs)
        sort_key = _place(self.order)
        agg_funcs = {"before": "max_by", "after": "min_by"}
        boundary_exprs = {
            f"{name}_{side}": f"{agg_funcs[side]}({name}, IF({name} IS NULL, NULL, {sort_key}))"
            for name, side, _ in lookups
        }
        cells = self._cells(**boundary_exprs)
        fallback_exprs = {
            f"{name}_{side}": f"{func}({name}_{side}) IGNORE NULLS {cells.over()}"
            for name, side, func in lookups
        }
        return self._carry(cells, fallback_exprs).add(
            **{
                name: f"coalesce({expr}, {name})"
                for name, expr in nearest_exprs.items()
            }
        )

    def result(self, *columns: str) -> DataFrame:
        """Select the given columns or expressions from the owned rows, so each row appears once."""
        return self.rows.filter(self.owned).selectExpr(*columns)

    def _cells(self, **aggregates: str) -> Series:
        summary_df = aggregate_by(
            self.rows.filter("_long AND _owned"), ["_cell", *self.keys], **aggregates
        )
        return Series(summary_df, self.keys, ["_cell"])

    def _carry(self, cells: Series, exprs: Mapping[str, str]) -> Series:
        lookup_df = cells.add(**exprs).result(*self.keys, "_cell", *exprs)
        return replace(
            self,
            rows=self.rows.join(F.broadcast(lookup_df), [*self.keys, "_cell"], "left"),
        )


def cut_series(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    lookback: int = 0,
    lookahead: int = 0,
) -> Series:
    """Split long series into segments that support windows of ``lookback`` preceding and ``lookahead`` following rows.

    A lightweight scan of the key and order columns detects long series; if there are none, the rows are used as is.
    Otherwise their rows are materialized once, and all later passes over them read that table.
    """
    keys = list(keys)
    sample_interval = max(
        1,
        get_size_limit(rows.sparkSession, "segmentRows", SEGMENT_ROWS)
        // CELLS_PER_SEGMENT,
    )
    max_samples = get_size_limit(rows.sparkSession, "maxMarks", MAX_SAMPLES)
    sample_counts_df = aggregate_by(
        _marks(rows, keys, order, sample_interval), keys, marks="count(1)"
    )
    skewed_keys_df = sample_counts_df.filter(f"marks > {LONG_SERIES_SAMPLES}").orderBy(
        F.desc("marks")
    )
    # Any series past this limit is at most about one segment long, so it is not split.
    longest_series = skewed_keys_df.head(math.ceil(max_samples / LONG_SERIES_SAMPLES))
    if not longest_series:
        return Series(rows, keys, order)

    # Filter on a literal IN list so the predicate is pushed down to the scan.
    is_long = F.col(keys[0]).isin(sorted({row[0] for row in longest_series}))
    long_df = materialize(rows.filter(is_long))
    short_df = rows.filter(~is_long | is_long.isNull())
    sample_interval *= math.ceil(sum(row.marks for row in longest_series) / max_samples)
    search_depth = (min(longest_series[0].marks, 2 * max_samples) + 1).bit_length()
    cells_df = _count_cells(long_df, keys, order, sample_interval, search_depth)
    layout_df = materialize(_build_segment_layout(cells_df, keys, lookback, lookahead))
    flagged_df = with_columns(long_df, _long="true").unionByName(
        with_columns(short_df, _long="false")
    )
    assigned_df = _assign_cells(
        flagged_df.join(F.broadcast(layout_df), keys, "left"),
        "_starts",
        order,
        search_depth,
    )
    # Emit the cell ID from the generator so the optimizer cannot inline the binary search into one huge expression.
    single_segment = f"array({_segment_position_expr(cell='0', segment='0', rows_before='0L', length='bigint(NULL)')})"
    replicate_expr = f"inline(coalesce(get(_copies, _cell - 1), {single_segment}))"
    return Series(
        assigned_df.selectExpr(
            *(f"`{name}`" for name in flagged_df.columns), replicate_expr
        ),
        keys,
        order,
        "_owned",
        True,
    )


def _segment_position_expr(
    cell: str, segment: str, rows_before: str, length: str
) -> str:
    """Build the SQL struct of position and ownership metadata for a row's copy in a segment."""
    is_owned = f"{segment} = {cell} DIV {CELLS_PER_SEGMENT}"
    return f"struct({cell} _cell, {segment} _segment, {is_owned} _owned, {rows_before} _rows_before, {length} _length)"


def _place(order: Sequence[str]) -> str:
    return order[0] if len(order) == 1 else f"struct({', '.join(order)})"


def _marks(
    rows: DataFrame, keys: list[str], order: Sequence[str], sample_interval: int
) -> DataFrame:
    """Sample about one in ``sample_interval`` rows. Hashing keeps the sample deterministic across task retries."""
    return rows.filter(
        f"shiftrightunsigned(xxhash64({', '.join([*keys, *order])}), 2) < {2**62 // sample_interval}L"
    )


def _assign_cells(
    rows: DataFrame, bounds: str, order: Sequence[str], search_depth: int
) -> DataFrame:
    """Add ``_cell``: the number of sorted bounds at or before the row, found by binary search."""
    rows = with_columns(rows, _cell="0")
    for step in (2**power for power in reversed(range(search_depth))):
        rows = with_columns(
            rows,
            _cell=f"IF(get({bounds}, _cell + {step - 1}) <= {_place(order)}, _cell + {step}, _cell)",
        )
    return rows


def _count_cells(
    rows: DataFrame,
    keys: list[str],
    order: Sequence[str],
    sample_interval: int,
    search_depth: int,
) -> DataFrame:
    """Compute the minimum sort key and exact row count of each cell in the long series."""
    bounds_df = aggregate_by(
        _marks(rows, keys, order, sample_interval),
        keys,
        _marks=f"sort_array(collect_list({_place(order)}))",
    )
    bounds_df = F.broadcast(bounds_df.filter(f"size(_marks) > {LONG_SERIES_SAMPLES}"))
    assigned_df = _assign_cells(
        rows.join(bounds_df, keys), "_marks", order, search_depth
    )
    return aggregate_by(
        assigned_df, ["_cell", *keys], _start=f"min({_place(order)})", _size="count(1)"
    )


def _build_segment_layout(
    cells_df: DataFrame, keys: list[str], lookback: int, lookahead: int
) -> DataFrame:
    """Return one row per long series with its cell boundaries and the segments each cell is replicated to."""
    series = Series(cells_df, keys, ["_start"])
    series = series.add(
        _cell=f"row_number() {series.over()} - 1",
        _last_cell=f"count(1) {series.over(UNBOUNDED_FRAME)} - 1",
        _before=f"coalesce(sum(_size) {series.over(PRECEDING_FRAME)}, 0)",
        _through=f"sum(_size) {series.over(CUMULATIVE_FRAME)}",
        _length=f"sum(_size) {series.over(UNBOUNDED_FRAME)}",
    )
    # One cell depends on another if the number of rows between them is less than the lookback or lookahead.
    window_prefix = f"OVER (PARTITION BY {', '.join(keys)} ORDER BY"
    first_dependent, last_dependent = "_cell", "_cell"
    if lookahead:
        first_dependent = f"greatest(min(_cell) {window_prefix} _before RANGE {lookahead - 1} PRECEDING) - 1, 0)"
    if lookback:
        frame = f"RANGE BETWEEN CURRENT ROW AND {lookback - 1} FOLLOWING"
        last_dependent = (
            f"least(max(_cell) {window_prefix} _through {frame}) + 1, _last_cell)"
        )
    series = series.add(
        _first=f"int({first_dependent} DIV {CELLS_PER_SEGMENT})",
        _last=f"int({last_dependent} DIV {CELLS_PER_SEGMENT})",
    )
    copies_expr = f"transform(sequence(_first, _last), segment -> {_segment_position_expr('_cell', 'segment', '_before', '_length')})"
    return aggregate_by(
        series.add(_copies=copies_expr).rows,
        keys,
        _starts="sort_array(collect_list(_start))",
        _copies="sort_array(collect_list(_copies))",
    )

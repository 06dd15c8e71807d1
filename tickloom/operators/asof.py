"""As-of (point-in-time) join that matches each row with the latest values known at its time."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame

from tickloom.functions.formulas import with_columns, aggregate_by
from tickloom.operators.joins import join_summary
from tickloom.operators.series import cut_series
from tickloom.sources.workspace import materialize


def asof_join(
    rows: DataFrame,
    observations: DataFrame,
    time: str,
    values: Sequence[str],
    by: Sequence[str] = (),
    tolerance: timedelta | None = None,
    strictly_before: bool = False,
    arrival: str | None = None,
) -> DataFrame:
    """Add each column in ``values`` as of the row's ``time``, with its observation time in ``<value>_<time>``.

    Both DataFrames must have ``time`` (a date or timestamp) and the ``by`` join keys. Each value column is matched
    independently, skipping nulls; to match whole rows, pack them into one struct. An observation is valid from its own
    time (exclusive with ``strictly_before``) until it is older than ``tolerance``. Ties are broken by the lowest
    ``arrival`` if given, otherwise by the lowest value. No row is dropped or duplicated, and a null key or time
    matches nothing.

    Only the distinct keys and times of ``rows`` are sorted with the observations, and long series are split into
    segments, so the join tolerates key skew on either side. ``rows`` is scanned twice.
    """
    added_columns = [column for name in values for column in (name, f"{name}_{time}")]
    if conflicting_columns := sorted(set(added_columns) & set(rows.columns)):
        raise ValueError(f"The rows already have {', '.join(conflicting_columns)}")
    if tolerance is not None and tolerance < timedelta(0):
        raise ValueError("The tolerance must not be negative")
    join_keys = [*by, time]
    dedup_exprs = {
        name: f"min_by(struct({name} AS value, {time} AS seen), IF({name} IS NULL, NULL, {arrival or name}))"
        for name in values
    }
    deduped_observations = with_columns(
        aggregate_by(observations.dropna(subset=join_keys), join_keys, **dedup_exprs),
        _turn=str(int(strictly_before)),
    )
    key_counts = with_columns(
        aggregate_by(rows, join_keys, _asking="count(1)"),
        _turn=str(int(not strictly_before)),
    )
    timeline = materialize(
        with_columns(
            deduped_observations.unionByName(key_counts, allowMissingColumns=True),
            _all="true",
        )
    )
    keys_not_null = " AND ".join(f"{name} IS NOT NULL" for name in join_keys)
    series = cut_series(
        timeline.filter(keys_not_null), by or ["_all"], [time, "_turn"]
    ).add_nearest(values)

    latest_exprs = {name: f"{name}_before" for name in values}
    if tolerance is not None:
        max_age = f"INTERVAL '{tolerance // timedelta(microseconds=1)}' MICROSECOND"
        latest_exprs = {
            name: f"IF({time} - {match}.seen <= {max_age}, {match}, NULL)"
            for name, match in latest_exprs.items()
        }
    matched_df = (
        series.add(**latest_exprs).result(*timeline.columns).filter("_asking > 0")
    )
    # Wrap the keys and time in a struct to make the join null-safe.
    key_struct = f"struct({', '.join(join_keys)})"
    lookup_df = matched_df.unionByName(
        timeline.filter(f"NOT ({keys_not_null})")
    ).selectExpr(
        key_struct,
        "_asking",
        *(f"{name}.{field}" for name in values for field in ("value", "seen")),
    )
    lookup_df = lookup_df.toDF("_moment", "_asking", *added_columns)
    return join_summary(
        with_columns(rows, _moment=key_struct), lookup_df, ["_moment"], "_asking"
    ).select(*rows.columns, *added_columns)

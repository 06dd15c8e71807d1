"""Joins that handle skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.formulas import with_columns
from tickloom.operators.partitions import estimate_partition_count
from tickloom.session import get_size_limit
from tickloom.sources.workspace import materialize

MAX_BROADCAST_ROWS = 500_000
# A key is hot if it holds at least 1/MAX_HOT_KEYS of all rows, so there can be at most this many hot keys.
MAX_HOT_KEYS = 10_000


def join_summary(
    df: DataFrame, summary_df: DataFrame, keys: Sequence[str], count_column: str
) -> DataFrame:
    """Inner join distinct rows to a narrow summary with one row per key and that key's row count in ``count_column``.

    The summary is broadcast if its row count is small enough. Otherwise hot keys are salted in proportion to their size.
    """
    summary_df = materialize(summary_df)
    keys = list(keys)
    num_keys, total_rows = summary_df.selectExpr(
        "count(1)", f"sum({count_column})"
    ).first()
    if num_keys <= get_size_limit(df.sparkSession, "broadcastRows", MAX_BROADCAST_ROWS):
        return df.join(F.broadcast(summary_df), keys)
    summary_df = with_columns(
        summary_df, _salts=f"1 + floor({count_column} / {total_rows} * {MAX_HOT_KEYS})"
    )
    with_salt_counts = df.join(
        F.broadcast(summary_df.filter("_salts > 1").select(*keys, "_salts")),
        keys,
        "left",
    )
    return salted_join(
        with_salt_counts, summary_df, keys, df.columns, "coalesce(_salts, 1)"
    ).drop("_salts")


def salted_join(
    skewed_df: DataFrame,
    small_df: DataFrame,
    keys: Sequence[str],
    salt_columns: Sequence[str],
    num_salts: int | str,
) -> DataFrame:
    """Inner join that salts ``skewed_df`` to spread each key across tasks, replicating ``small_df`` once per salt.

    ``num_salts`` is an integer, or a SQL expression that gives the same value on both sides. The salt is a hash of
    ``salt_columns``, so it is deterministic across task retries.
    """
    salted_df = with_columns(
        skewed_df, _salt=f"pmod(xxhash64({', '.join(salt_columns)}), {num_salts})"
    )
    replicated_df = with_columns(
        small_df, _salt=f"explode(sequence(0L, {num_salts} - 1L))"
    )
    if num_partitions := estimate_partition_count(skewed_df):
        salted_df, replicated_df = (
            side.repartition(num_partitions, *keys, "_salt")
            for side in (salted_df, replicated_df)
        )
    return salted_df.join(replicated_df, [*keys, "_salt"]).drop("_salt")

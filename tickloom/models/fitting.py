"""Shared helpers for model fitting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tickloom.functions.formulas import with_columns, flag
from tickloom.session import get_shuffle_partitions

PREDICTION = flag("probability > 0.5")
TASKS_PER_CORE = 8


def with_feature_array(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add the ``features`` array column used to fit models on the executors."""
    return with_columns(
        df, features=f"array({', '.join(f'double({name})' for name in features)})"
    )


def repartition_groups(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition small, compute-heavy groups by key, so Spark does not coalesce them into a few tasks by size."""
    return df.repartition(
        get_shuffle_partitions(df.sparkSession, TASKS_PER_CORE), *keys
    )

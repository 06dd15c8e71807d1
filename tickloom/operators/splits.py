"""Train/test splits and cross-validation folds. Built on ``Series``, so groups can be arbitrarily large."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.formulas import with_columns
from tickloom.operators.series import Series, cut_series

SEED = 42
TRAIN_FRACTION = 0.8
RANDOM_TRAIN_FRACTION = 0.6
NUM_FOLDS = 3
OVERSAMPLING_FACTOR = 64
# Walk-forward validation trains on one trading year and tests on the following month.
WINDOW_ROWS, STEP_ROWS = 252, 21
# A row is in the test set of at most one fold, then in the training set of folds trains_from through trains_to.
FOLD_COLUMNS = ("tested_in", "trains_from", "trains_to")


def with_row_numbers(series: Series) -> DataFrame:
    """Add ``row_no``, the 1-based row number within each group, and ``group_rows``, the group's row count."""
    columns = [name for name in series.rows.columns if not name.startswith("_")]
    return series.add(row_no=series.position, group_rows=series.length).result(
        *columns, "row_no", "group_rows"
    )


def ordered_split(series: Series, train_fraction: float = TRAIN_FRACTION) -> DataFrame:
    """Set ``split`` to train for the first ``train_fraction`` of each series (rounded down) and to test for the rest.

    Also adds ``row_no``, ``group_rows`` and ``train_rows``.
    """
    if not 0 <= train_fraction <= 1:
        raise ValueError(
            f"The training share must lie between 0 and 1, not {train_fraction}"
        )
    numerator, denominator = (
        Fraction(train_fraction).limit_denominator(10_000).as_integer_ratio()
    )
    df = with_columns(
        with_row_numbers(series),
        train_rows=f"group_rows * {numerator} DIV {denominator}",
    )
    return with_columns(df, split="IF(row_no <= train_rows, 'train', 'test')")


def _draw(id_columns: Sequence[str], seed: int) -> str:
    """Build a SQL expression for a seeded hash of the ID columns, independent of row order and partitioning."""
    return f"xxhash64({seed}, {', '.join(id_columns)})"


def random_split(
    df: DataFrame,
    keys: Sequence[str],
    id_columns: Sequence[str],
    train_fraction: float = RANDOM_TRAIN_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Apply ``ordered_split`` in seeded random order to each group, or to the whole table if ``keys`` is empty."""
    hashed_df = with_columns(
        df, _draw=_draw([*keys, *id_columns], seed), _pool=f"isnotnull({id_columns[0]})"
    )
    return ordered_split(
        cut_series(hashed_df, keys or ["_pool"], ["_draw", *id_columns]), train_fraction
    )


def uniform_sample(
    df: DataFrame, id_columns: Sequence[str], size: int, seed: int = SEED
) -> DataFrame:
    """Deterministically sample up to ``size`` rows without replacement, adding ``sample_no`` in ID order."""
    hash_expr = _draw(id_columns, seed)
    row_count = df.count()
    if row_count > OVERSAMPLING_FACTOR * size:
        # The sample takes the lowest hashes. Without this pre-filter, every partition would send its top N to one task.
        candidates_df = df.filter(
            f"{hash_expr} <= {2**64 * OVERSAMPLING_FACTOR * size // row_count - 2**63}"
        )
        df = candidates_df if candidates_df.count() >= size else df
    sample_df = df.orderBy(F.expr(hash_expr), *id_columns).limit(size)
    return sample_df.selectExpr(
        f"row_number() OVER (ORDER BY {', '.join(id_columns)}) AS sample_no", "*"
    )


def expanding_folds(
    df: DataFrame, size_column: str, num_folds: int = NUM_FOLDS
) -> DataFrame:
    """Add ``FOLD_COLUMNS`` for expanding-window cross-validation, given ``row_no`` and group sizes in ``size_column``.

    Each of a group's last ``num_folds`` equal-sized blocks is the test set once, with all earlier rows as training set.
    """
    block_size = f"({size_column} DIV {num_folds + 1})"
    test_fold = f"greatest(int({num_folds} - ({size_column} - row_no) DIV greatest({block_size}, 1)), 0)"
    fold_exprs = [f"nullif({test_fold}, 0)", f"{test_fold} + 1", str(num_folds)]
    return with_columns(
        df.filter(f"{block_size} > 0"), **dict(zip(FOLD_COLUMNS, fold_exprs))
    )


def assign_walk_forward_folds(
    df: DataFrame, window: int = WINDOW_ROWS, step: int = STEP_ROWS
) -> DataFrame:
    """Add ``FOLD_COLUMNS`` for walk-forward validation, given ``row_no`` and ``group_rows``.

    Fold k (0-based) trains on ``window`` rows starting at offset ``k * step`` and tests on up to ``step`` rows after them.
    """
    test_fold = f"greatest(int(floor((row_no - 1 - {window}) / {step})), -1)"
    last_fold = f"int(least(row_no - 1, group_rows - 1 - {window}) DIV {step})"
    fold_exprs = [f"nullif({test_fold}, -1)", f"{test_fold} + 1", last_fold]
    return with_columns(
        df.filter(f"group_rows > {window}"), **dict(zip(FOLD_COLUMNS, fold_exprs))
    )


def assign_single_fold(df: DataFrame) -> DataFrame:
    """Add ``FOLD_COLUMNS`` that represent the existing ``split`` as a single fold, numbered 0."""
    fold_exprs = ["IF(split = 'test', 0, NULL)", "IF(split = 'test', 1, 0)", "0"]
    return with_columns(df, **dict(zip(FOLD_COLUMNS, fold_exprs)))


def explode_folds(df: DataFrame) -> DataFrame:
    """Explode each row into one row per ``fold`` in its ``FOLD_COLUMNS``, with its ``split`` for that fold."""
    folds_expr = (
        "sequence(coalesce(tested_in, trains_from), greatest(tested_in, trains_to))"
    )
    return with_columns(
        with_columns(df, fold=f"explode({folds_expr})"),
        split="IF(fold = tested_in, 'test', 'train')",
    )

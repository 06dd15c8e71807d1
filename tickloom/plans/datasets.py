"""Jobs that prepare model datasets: splitting, scaling, sampling and feature selection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.config import DataSettings
from tickloom.functions.formulas import aggregate_by
from tickloom.models.selection import find_redundant
from tickloom.operators import scaling, splits
from tickloom.operators.bars import deduplicate_daily_bars, in_date_range, select_bars
from tickloom.operators.features import (
    BASIC_FEATURES,
    FeatureSet,
    basic_features,
    daily_features,
)
from tickloom.operators.series import Series, cut_series
from tickloom.plans import inputs
from tickloom.plans.features import feature_matrix
from tickloom.plans.inputs import SCREEN_END, SCREEN_START
from tickloom.sources.results import save_result
from tickloom.sources.tables import FACTOR_FEATURES, read_raw, read_table
from tickloom.sources.workspace import resolve_output_folder


def build_sample_series(df: DataFrame) -> Series:
    """Build a time-ordered series of training rows per ticker. Dates can repeat, so the group size is unbounded."""
    return cut_series(df, ["ticker"], ["bar_date", "sample_id"])


def split_by_date(
    features_df: DataFrame, train_fraction: float = splits.TRAIN_FRACTION
) -> DataFrame:
    """Split each ticker's daily feature rows chronologically using ``ordered_split``."""
    return splits.ordered_split(
        Series(features_df, ["ticker"], ["bar_date"]), train_fraction
    )


def prepare_training_data(
    spark: SparkSession,
    data_dir: str,
    tickers: Sequence[str] | None = None,
    start: str = DataSettings.start_date,
    end: str = DataSettings.end_date,
    train_share: float = splits.TRAIN_FRACTION,
    output_dir: str | None = None,
) -> DataFrame:
    """Build features and labels from a date range of bars, split them chronologically and return a per-ticker summary.

    Writes ``training_data``, partitioned by ``split``.
    """
    bars_df = select_bars(read_table(spark, data_dir, "daily_bars"), tickers=tickers)
    in_range_df = deduplicate_daily_bars(select_bars(bars_df, start, end))
    split_df = split_by_date(daily_features(in_range_df), train_share).drop(
        "row_no", "group_rows", "train_rows"
    )
    split_df = save_result(
        split_df,
        resolve_output_folder(spark, output_dir, "prepare_training_data"),
        "training_data",
        ["split"],
    )
    count_exprs = {
        **{
            f"{split}_rows": f"count_if(split = '{split}')"
            for split in ("train", "test")
        },
        **{
            f"{split}_positives": f"count_if(split = '{split}' AND label = 1)"
            for split in ("train", "test")
        },
    }
    date_exprs = {
        "last_train_date": "max(IF(split = 'train', bar_date, NULL))",
        "first_test_date": "min(IF(split = 'test', bar_date, NULL))",
    }
    bar_dates_df = bars_df.select(
        "ticker", F.when(in_date_range(start, end), F.col("bar_date")).alias("bar_date")
    )
    bar_counts_df = aggregate_by(
        bar_dates_df, ["ticker"], bar_count="count(DISTINCT bar_date)"
    )
    return bar_counts_df.join(
        aggregate_by(split_df, ["ticker"], **count_exprs, **date_exprs),
        "ticker",
        "left",
    ).selectExpr(
        "ticker",
        "CASE WHEN train_rows > 0 THEN 'ok' WHEN bar_count > 0 THEN 'too_short' ELSE 'no_data' END AS status",
        *(f"coalesce({name}, 0) AS {name}" for name in ("bar_count", *count_exprs)),
        *date_exprs,
    )


def scaled_basic_features(bars_df: DataFrame) -> DataFrame:
    """Compute the basic features and min-max scale them to [0, 1] per ticker."""
    return scaling.scale_per_ticker(basic_features(bars_df), list(BASIC_FEATURES))


def pooled_training_set(
    spark: SparkSession,
    data_dir: str,
    list_name: str = "core",
    start: str = SCREEN_START,
    end: str = SCREEN_END,
) -> DataFrame:
    """Build one training set from all tickers in a list, scaling features per ticker to make them comparable."""
    universe_df = inputs.load_listed_tickers(spark, data_dir, list_name)
    return scaled_basic_features(
        inputs.daily_bars(spark, data_dir, start, end).join(
            universe_df, "ticker", "semi"
        )
    )


def _scale_samples(
    spark: SparkSession, data_dir: str, method: str, output_path: str
) -> DataFrame:
    split_df = splits.ordered_split(
        build_sample_series(read_table(spark, data_dir, "training_rows"))
    )
    scaler_df = save_result(
        scaling.fit_scaler(split_df.filter("split = 'train'"), FACTOR_FEATURES, method),
        output_path,
        "scaler",
    )
    return scaling.apply_scaler(split_df, scaler_df).select(
        "sample_id", "split", *FACTOR_FEATURES
    )


def standardize_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Z-score all rows using the training set's means and standard deviations. Writes ``scaler`` for use on new data."""
    return _scale_samples(
        spark,
        data_dir,
        "standard",
        resolve_output_folder(spark, output_dir, "standardize_features"),
    )


def normalize_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Min-max scale all rows using the training set's ranges. Writes ``scaler`` for use on new data."""
    return _scale_samples(
        spark,
        data_dir,
        "min_max",
        resolve_output_folder(spark, output_dir, "normalize_features"),
    )


def sample_rows(
    spark: SparkSession, data_dir: str, size: int = 1000, seed: int = splits.SEED
) -> DataFrame:
    """Return a deterministic uniform sample of the training rows, small enough for model explainability."""
    return splits.uniform_sample(
        read_raw(spark, data_dir, "training_rows"), ["sample_id"], size, seed
    )


def split_random(
    spark: SparkSession,
    data_dir: str,
    train_share: float = splits.RANDOM_TRAIN_FRACTION,
    seed: int = splits.SEED,
) -> DataFrame:
    """Apply a seeded random split with exact proportions to each ticker's rows. This leaks future data into training."""
    split_df = splits.random_split(
        read_raw(spark, data_dir, "training_rows"),
        ["ticker"],
        ["sample_id"],
        train_share,
        seed,
    )
    return split_df.selectExpr(
        "sample_id", "ticker", "bar_date", "group_rows AS ticker_rows", "split"
    )


def split_rolling_origin(
    spark: SparkSession, data_dir: str, folds: int = splits.NUM_FOLDS
) -> DataFrame:
    """Assign each ticker's rows to expanding-window folds for cross-validation without look-ahead bias."""
    numbered_df = splits.with_row_numbers(
        build_sample_series(read_raw(spark, data_dir, "training_rows"))
    )
    folds_df = splits.explode_folds(
        splits.expanding_folds(numbered_df, "group_rows", folds)
    )
    return folds_df.select("fold", "sample_id", "ticker", "bar_date", "split")


def drop_correlated_features(
    spark: SparkSession, data_dir: str, limit: float = 0.95
) -> DataFrame:
    """Identify redundant technical features by their correlation across the whole ticker universe."""
    return find_redundant(feature_matrix(spark, data_dir), FeatureSet().names, limit)

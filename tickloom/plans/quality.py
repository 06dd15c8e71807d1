"""Jobs that validate, profile and clean bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.formulas import (
    all_not_null,
    with_columns,
    month_start,
    aggregate_by,
)
from tickloom.operators import cleaning, quality
from tickloom.operators.bars import DAILY_VALUES, OHLCV
from tickloom.sources.results import save_result
from tickloom.sources.tables import read_table
from tickloom.sources.workspace import resolve_output_folder

# Distinct counts use HyperLogLog sketches with 2^15 registers, giving a standard error of about 0.6%.
SKETCH_BITS = 15


def validate_ohlcv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count each ticker's daily bars that violate a consistency rule. Writes those bars to ``violations``."""
    bars = read_table(spark, data_dir, "daily_bars")
    save_result(
        quality.find_rule_violations(bars),
        resolve_output_folder(spark, output_dir, "validate_ohlcv"),
        "violations",
    )
    return quality.count_violations(bars)


def quality_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile each ticker's daily bars: size, missing values, repeats and date range. Writes ``column_types.csv``."""
    bars = read_table(spark, data_dir, "daily_bars")
    save_result(
        quality.column_types(bars),
        resolve_output_folder(spark, output_dir, "quality_summary"),
        "column_types.csv",
    )
    return quality.profile_daily_bars(bars)


def quality_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count outliers (using exact quartiles), negatives and zeros in intraday bars, per ticker and column."""
    return quality.exact_outliers(read_table(spark, data_dir, "intraday_bars"))


def daily_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count outliers (using exact quartiles), negatives and zeros in daily bars, per ticker and column."""
    return quality.exact_outliers(
        read_table(spark, data_dir, "daily_bars"), DAILY_VALUES
    )


def approx_outlier_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles and outlier fences per ticker and column of the intraday feed, without sorting it."""
    return quality.approximate_fences(read_table(spark, data_dir, "intraday_bars"))


def approx_feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count intraday rows and estimate distinct tickers and bars per month as a cheap completeness check."""
    return aggregate_by(
        with_columns(
            read_table(spark, data_dir, "intraday_bars"), month_start=month_start("ts")
        ),
        ["month_start"],
        total_rows="count(1)",
        incomplete_rows=f"count_if(NOT {all_not_null(OHLCV)})",
        first_ts="min(ts)",
        last_ts="max(ts)",
        approx_tickers=f"hll_sketch_estimate(hll_sketch_agg(xxhash64(ticker), {SKETCH_BITS}))",
        approx_bars=f"hll_sketch_estimate(hll_sketch_agg(xxhash64(ticker, ts), {SKETCH_BITS}))",
    )


def clean_forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill missing values in intraday bars and deduplicate by ticker and timestamp."""
    return cleaning.fill_and_deduplicate(
        read_table(spark, data_dir, "intraday_bars"), "forward_fill"
    )


def clean_interpolate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linearly interpolate missing values in intraday bars and deduplicate by ticker and timestamp."""
    return cleaning.fill_and_deduplicate(
        read_table(spark, data_dir, "intraday_bars"), "interpolate"
    )


def clean_daily_bars(
    spark: SparkSession, data_dir: str, method: str = "forward_fill"
) -> DataFrame:
    """Fill missing values in daily bars and deduplicate by ticker and date.

    ``method`` is one of ``forward_fill``, ``backward_fill`` or ``interpolate``.
    """
    bars = read_table(spark, data_dir, "daily_bars")
    return cleaning.fill_and_deduplicate(
        bars, method, time="bar_date", arrival="row_id", columns=DAILY_VALUES
    )


def drop_incomplete_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first complete daily bar per ticker and date."""
    return cleaning.drop_incomplete_bars(read_table(spark, data_dir, "daily_bars"))

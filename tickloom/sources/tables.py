"""Schemas and readers for the input tables, each stored at ``<data_dir>/<name>.parquet`` (a file or a folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.formulas import nullify_non_finite
from tickloom.operators.bars import normalize_bar_columns
from tickloom.sources import filesystem

PRICES = "open_price double, high_price double, low_price double, close_price double"
FILES_SCHEMA = "file_name string, content string"
FACTOR_FEATURES = tuple(f"feature_{index}" for index in range(10))

SCHEMAS = {
    "daily_bars": (
        f"row_id bigint, ticker string, bar_date date, {PRICES}, adj_close double, volume bigint, "
        "loaded_at timestamp_ntz"
    ),
    "intraday_bars": f"msg_id bigint, ticker string, ts timestamp_ntz, {PRICES}, volume bigint, sent_at timestamp_ntz",
    "bar_files": FILES_SCHEMA,
    "list_files": FILES_SCHEMA,
    "indicator_files": FILES_SCHEMA,
    "ticker_lists": "entry_id bigint, list_name string, ticker string, company string, sector string",
    "signal_feed": (
        "row_id bigint, model_name string, ticker string, bar_date date, prediction int, prediction_proba double, "
        "scored_at timestamp_ntz"
    ),
    "strategy_returns": "series_id bigint, ret_date date, ret double",
    "factor_returns": "factor string, ret_date date, ret double",
    "account_equity": "account_id bigint, mark_date date, equity double",
    "training_rows": (
        "sample_id bigint, ticker string, bar_date date, "
        + "".join(f"{name} double, " for name in FACTOR_FEATURES)
        + "label int"
    ),
}


def read_raw(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table without cleaning its values. Bar tables missing a required column are rejected."""
    path = f"{data_dir}/{table_name}.parquet"
    if table_name in ("daily_bars", "intraday_bars"):
        # An explicit schema would silently fill a missing column with nulls.
        return normalize_bar_columns(spark.read.parquet(path))
    return spark.read.schema(SCHEMAS[table_name]).parquet(path)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table, replacing NaN and infinity with null."""
    return nullify_non_finite(read_raw(spark, data_dir, table_name))


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a table as a file stream using its declared schema, replacing NaN and infinity with null."""
    reader = spark.readStream.schema(SCHEMAS[table_name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = f"{data_dir}/{table_name}.parquet"
    if not filesystem.exists(spark, path):
        raise FileNotFoundError(f"No table at {path}")
    if not filesystem.is_folder(spark, path):
        # The streaming file source accepts a folder or a glob pattern, but not a plain file path.
        path = f"{data_dir}/{{{table_name}.parquet}}"
    return nullify_non_finite(reader.parquet(path))

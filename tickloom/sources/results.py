"""Versioned storage for named results.

Each save writes a new numbered version in the result's folder, and each load reads the latest committed version.
Results are therefore replaced atomically, a failed run leaves the previous version readable, and jobs never delete
existing data at the paths they are given.
"""

from __future__ import annotations

import json
import re
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickloom.functions.formulas import with_columns
from tickloom.session import get_shuffle_partitions
from tickloom.sources import filesystem

MANIFEST = "_manifest.json"
TIMESTAMP_FORMAT = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
FORMAT_OPTIONS = {
    "csv": {
        "header": "true",
        "escape": '"',
        "multiLine": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        **TIMESTAMP_FORMAT,
    },
    "json": TIMESTAMP_FORMAT,
    "parquet": {},
}
MANY_FILES_OPTIONS = {
    # Commit files in each task rather than all on the driver. They only become visible once the manifest is written.
    "mapreduce.fileoutputcommitter.algorithm.version": "2",
    # On local disk, Hadoop would otherwise add a checksum file per file and spawn a process to set its permissions.
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def list_versions(spark: SparkSession, folder: str) -> list[str]:
    """Return the paths of all versions, committed or not, oldest first."""
    return [
        f"{folder}/{name}"
        for name in filesystem.children(spark, folder)
        if re.fullmatch(r"v\d{8}", name)
    ]


def get_next_version_path(spark: SparkSession, folder: str) -> str:
    """Return the path for a new version, numbered after all existing ones."""
    max_version = max(
        (int(path[-8:]) for path in list_versions(spark, folder)), default=0
    )
    return f"{folder}/v{max_version + 1:08d}"


def complete_version(
    spark: SparkSession, path: str, manifest: Mapping[str, Any]
) -> None:
    """Commit a version by writing its manifest, making it visible to readers."""
    filesystem.write_text_atomically(spark, f"{path}/{MANIFEST}", json.dumps(manifest))


def get_latest_version(
    spark: SparkSession, folder: str
) -> tuple[str, dict[str, Any]] | None:
    """Return the path and manifest of the latest committed version, or None if there is none."""
    for path in reversed(list_versions(spark, folder)):
        if filesystem.exists(spark, f"{path}/{MANIFEST}"):
            return path, json.loads(filesystem.read_text(spark, f"{path}/{MANIFEST}"))
    return None


def _infer_format(name: str) -> str:
    return next(
        (extension for extension in FORMAT_OPTIONS if name.endswith(f".{extension}")),
        "parquet",
    )


def _read(
    spark: SparkSession, path: str, file_format: str, schema: StructType
) -> DataFrame:
    # With a null sentinel that never occurs, unquoted empty CSV fields read as null and quoted ones as empty strings.
    df = spark.read.load(
        path,
        format=file_format,
        schema=schema,
        nullValue="\0",
        **FORMAT_OPTIONS[file_format],
    )
    return df.selectExpr(*(f"`{name}`" for name in schema.names))


def _write(
    rows: DataFrame, folder: str, name: str, partition_by: Sequence[str], **options: str
) -> str:
    spark = rows.sparkSession
    file_format = _infer_format(name)
    path = get_next_version_path(spark, f"{folder}/{name}")
    rows.write.save(
        path,
        format=file_format,
        partitionBy=list(partition_by),
        **FORMAT_OPTIONS[file_format],
        **options,
    )
    complete_version(spark, path, {"schema": rows.schema.jsonValue()})
    return path


def save_result(
    rows: DataFrame, folder: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Save rows as the latest version of a named result and return a DataFrame that reads them back.

    Names ending in ``.csv`` or ``.json`` use that format; all others use Parquet. Missing folders are created.
    """
    return _read(
        rows.sparkSession,
        _write(rows, folder, name, partition_by),
        _infer_format(name),
        rows.schema,
    )


def load_result(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Load the latest committed version of a result using its saved schema."""
    latest_version = get_latest_version(spark, f"{folder}/{name}")
    if latest_version is None:
        raise FileNotFoundError(f"No saved result at {folder}/{name}")
    path, manifest = latest_version
    if "parts" in manifest:
        raise ValueError(
            f"{folder}/{name} is an incremental table; read it through open_store"
        )
    return _read(
        spark, path, _infer_format(name), StructType.fromJson(manifest["schema"])
    )


def export_ranking(
    ranking_df: DataFrame, folder: str, name: str, order: str
) -> DataFrame:
    """Save a top-k table as a single sorted CSV file with a header."""
    return save_result(
        ranking_df.repartition(1).sortWithinPartitions(order), folder, f"{name}.csv"
    )


def save_per_ticker(
    rows: DataFrame, folder: str, name: str, order: Sequence[str]
) -> None:
    """Save one sorted file per ticker. The row count per ticker must be bounded."""
    # URL-encode tickers so that any character is safe in a partition path.
    encoded_df = with_columns(rows, ticker="url_encode(ticker)")
    # File count dominates the write cost. Size-based partitioning would assign thousands of files to one task.
    repartitioned_df = encoded_df.repartition(
        get_shuffle_partitions(rows.sparkSession), "ticker"
    )
    _write(
        repartitioned_df.sortWithinPartitions("ticker", *order),
        folder,
        name,
        ["ticker"],
        **MANY_FILES_OPTIONS,
    )


def load_per_ticker(
    spark: SparkSession, folder: str, name: str, ticker: str | None = None
) -> DataFrame:
    """Load a result written by ``save_per_ticker``. If ``ticker`` is given, only its partition is read."""
    df = load_result(spark, folder, name)
    return _decode_tickers(
        df
        if ticker is None
        else df.filter(F.col("ticker") == F.url_encode(F.lit(ticker)))
    )


def _decode_tickers(rows: DataFrame) -> DataFrame:
    return with_columns(rows, ticker="coalesce(url_decode(ticker), '')")

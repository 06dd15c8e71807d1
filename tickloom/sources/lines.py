"""Read text files into a DataFrame of numbered lines, each tagged with its file's header.

Spark's CSV reader applies one header to a whole folder and does not number lines. The output has ``LINE_COLUMNS``:
``line_no`` is the 1-based line number in the file, where empty lines are counted but produce no row, and ``record_no``
is the 0-based index among non-empty lines. Record 0 is the ``header``. Every file has one: it is empty if the file has
no text, and null if the content is unreadable. Lines end in LF or CRLF, and a leading byte-order mark is ignored.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.csv_text import split_lines
from tickloom.functions.formulas import with_columns, aggregate_by
from tickloom.operators.joins import join_summary
from tickloom.operators.series import PRECEDING_FRAME, UNBOUNDED_FRAME, Series
from tickloom.sources import filesystem
from tickloom.sources.workspace import materialize

LINE_COLUMNS = ["file_name", "line_no", "record_no", "line", "header"]
LINE_SCHEMA = (
    "file_name string, line_no bigint, record_no bigint, line string, header string"
)


def read_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lines of all files in a folder."""
    scanned_df = scan_splits(spark, [str(folder)])
    files_df = filesystem.list_file_paths(spark, str(folder)).selectExpr(
        "substring_index(path, '/', -1) AS file_name"
    )
    empty_files_df = files_df.join(
        scanned_df.filter("record_id IS NOT NULL").select("file_name").distinct(),
        "file_name",
        "anti",
    )
    return _assign_line_numbers(scanned_df).unionByName(
        with_columns(
            empty_files_df, line_no="1L", record_no="0L", line="''", header="''"
        )
    )


def read_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read the lines of the given files, which must have distinct names. Files with no text produce no rows."""
    return _assign_line_numbers(scan_splits(spark, paths))


def scan_splits(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read each line with its ``split`` (the input split's starting byte offset) and its position within the task.

    Files of any size are split across tasks according to ``spark.sql.files.maxPartitionBytes``. The result is
    materialized because a second scan could be partitioned differently.
    """
    escaped_paths = [re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path) for path in paths]
    lines_df = spark.read.text(escaped_paths, lineSep="\n").selectExpr(
        "_metadata.file_name",
        "_metadata.file_block_start AS split",
        "make_valid_utf8(value) AS value",
    )
    scanned_df = lines_df.selectExpr(
        "IF(contains(file_name, '%'), url_decode(replace(file_name, '+', '%2B')), file_name) AS file_name",
        "split",
        "monotonically_increasing_id() AS line_id",
        r"IF(value IN ('', '\r'), NULL, monotonically_increasing_id()) AS record_id",
        r"IF(endswith(value, '\r'), left(value, length(value) - 1), value) AS line",
    )
    return materialize(scanned_df)


def _assign_line_numbers(scanned_df: DataFrame) -> DataFrame:
    """Number the lines of each file using cumulative offsets computed from one summary row per split."""
    splits_df = aggregate_by(
        scanned_df,
        ["file_name", "split"],
        lines="count(1)",
        records="count(record_id)",
        first_line="min(line_id)",
        first_record="min(record_id)",
    )
    # Look up each split's first record separately: aggregating a string would make Spark sort all lines.
    splits_df = materialize(splits_df)
    first_records_df = scanned_df.selectExpr(
        "record_id AS first_record", "line AS opening"
    )
    first_records_df = first_records_df.join(
        splits_df.select("first_record"), "first_record", "semi"
    )
    series = Series(
        splits_df.join(first_records_df, "first_record", "left"),
        ["file_name"],
        ["split"],
    )
    offsets_df = series.result(
        "file_name",
        "split",
        "lines",
        f"coalesce(sum(lines) {series.over(PRECEDING_FRAME)}, 0) + 1 - first_line AS line_offset",
        f"coalesce(sum(records) {series.over(PRECEDING_FRAME)}, 0) - first_record AS record_offset",
        f"first(opening, true) {series.over(UNBOUNDED_FRAME)} AS header",
    )
    joined_df = join_summary(
        scanned_df.filter("record_id IS NOT NULL"),
        offsets_df,
        ["file_name", "split"],
        "lines",
    )
    return with_columns(
        joined_df,
        line_no="line_id + line_offset",
        record_no="record_id + record_offset",
    ).select(LINE_COLUMNS)


def unpack(files_df: DataFrame) -> DataFrame:
    """Explode a DataFrame of ``file_name`` and ``content`` into numbered lines."""
    numbered_lines_expr = f"transform({split_lines('content')}, (line, place) -> struct(place + 1L AS line_no, line AS line))"
    empty_header_expr = (
        "array(struct(1L AS line_no, IF(content IS NULL, NULL, '') AS line))"
    )
    files_df = with_columns(
        files_df, records=f"filter({numbered_lines_expr}, record -> record.line != '')"
    )
    files_df = with_columns(
        with_columns(
            files_df, records=f"IF(size(records) > 0, records, {empty_header_expr})"
        ),
        header="records[0].line",
    )
    lines_df = files_df.selectExpr(
        "file_name", "header", "posexplode(records) AS (place, record)"
    )
    # Rebalance the lines across partitions so that one very large file does not skew downstream tasks.
    lines_df = lines_df.selectExpr(
        "file_name",
        "record.line_no",
        "bigint(place) AS record_no",
        "record.line",
        "header",
    )
    return lines_df.hint("rebalance")

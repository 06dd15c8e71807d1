"""Parsers for CSV folders with per-file schemas: price archives, ticker lists and indicators.

Each parser takes a ``lines`` DataFrame, read from a folder or a Parquet archive.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.csv_text import split_fields, parse_date, parse_number
from tickloom.functions.formulas import (
    with_columns,
    concat_matching_names,
    aggregate_by,
)
from tickloom.operators.bars import DAILY_VALUES, VENDOR_COLUMN_MAP
from tickloom.operators.joins import join_summary
from tickloom.sources import filesystem

log = logging.getLogger(__name__)

TRADING_HEADERS = ("open", "high", "low", "close", "volume")
# Strings that represent a missing number in price archives.
NULL_VALUES = ("", "null", "NaN", "N/A")
# Maps each indicator file to its series name: the two-year rate and four put/call ratios.
INDICATOR_FILES = {
    "DGS2.csv": "dgs2",
    "equitypc.csv": "equity_pc",
    "indexpc.csv": "index_pc",
    "totalpc.csv": "total_pc",
    "vixpc.csv": "vix_pc",
}


def read_csv(
    spark: SparkSession, path: str, schema: str | None = None
) -> DataFrame | None:
    """Read a CSV file with a header; warn and return None if it does not exist."""
    if not filesystem.exists(spark, path):
        log.warning("No file at %s", path)
        return None
    return spark.read.csv(
        path, schema=schema, header=True, inferSchema=schema is None, escape='"'
    )


def _missing_columns_expr(required_columns: tuple[str, ...]) -> str:
    return concat_matching_names(
        {name: f"NOT array_contains(names, '{name}')" for name in required_columns}
    )


def check_bar_files(lines: DataFrame) -> DataFrame:
    """Report each file's missing OHLCV columns and data line count."""
    files = aggregate_by(lines, ["file_name", "header"], data_lines="max(record_no)")
    report = with_columns(
        files, names=split_fields("lower(coalesce(header, ''))")
    ).selectExpr(
        "file_name",
        f"{_missing_columns_expr(TRADING_HEADERS)} AS missing_columns",
        "array_contains(names, 'date') AS has_date",
        "array_contains(names, 'adj close') AS has_adj_close",
        "data_lines",
    )
    return with_columns(report, is_valid="missing_columns = '' AND data_lines > 0")


def parse_bar_files(lines: DataFrame) -> DataFrame:
    """Parse price files into one row per data line, or a single row for a rejected file.

    ``reason`` holds the rejection reason and is null for valid bars.
    """
    headers = with_columns(
        aggregate_by(lines, ["file_name", "header"], lines="count(1)"),
        names=split_fields("lower(header)"),
    )
    missing_columns = _missing_columns_expr(("date", *TRADING_HEADERS))
    layouts = headers.selectExpr(
        "file_name",
        "lines",
        f"""CASE
            WHEN NOT endswith(file_name, '.csv') THEN 'not a .csv file'
            WHEN header IS NULL THEN 'unreadable file'
            WHEN {missing_columns} != '' THEN concat('header lacks ', {missing_columns})
        END AS file_reason""",
        "size(names) AS width",
        *(
            f"int(array_position(names, '{name}')) - 1 AS {column}_at"
            for name, column in VENDOR_COLUMN_MAP.items()
        ),
    )
    lines = join_summary(lines.drop("header"), layouts, ["file_name"], "lines")
    lines = with_columns(
        lines.filter("(record_no > 0) = (file_reason IS NULL)"),
        fields=split_fields("line"),
    )
    field_exprs = {
        column: f"get(fields, {column}_at)" for column in VENDOR_COLUMN_MAP.values()
    }
    lines = with_columns(
        lines,
        bar_date=parse_date(f"substring_index({field_exprs['bar_date']}, ' ', 1)"),
        **{column: parse_number(field_exprs[column]) for column in DAILY_VALUES},
    )
    malformed_columns = concat_matching_names(
        {
            name: f"{name} IS NULL AND {field_exprs[name]} NOT IN {NULL_VALUES}"
            for name in DAILY_VALUES
        }
    )
    return lines.selectExpr(
        "left(file_name, length(file_name) - length('.csv')) AS ticker",
        "line_no",
        "bar_date",
        *DAILY_VALUES,
        "file_name",
        "line",
        f"""CASE
            WHEN file_reason IS NOT NULL THEN file_reason
            WHEN size(fields) != width THEN 'field count differs from the header'
            WHEN bar_date IS NULL THEN 'missing or invalid date'
            WHEN {malformed_columns} != '' THEN concat('not a number: ', {malformed_columns})
        END AS reason""",
    )


def parse_ticker_lists(lines: DataFrame) -> DataFrame:
    """Parse ticker lists into one row per entry, using ``Ticker``, ``Symbol`` or the first column, in that order."""
    position_exprs = ", ".join(
        f"nullif(array_position(names, '{name}'), 0)" for name in ("Ticker", "Symbol")
    )
    entries = with_columns(lines.filter("record_no > 0"), names=split_fields("header"))
    return with_columns(
        entries, ticker_at=f"int(coalesce({position_exprs}, 1)) - 1"
    ).selectExpr(
        "file_name",
        "record_no AS list_position",
        "get(names, ticker_at) AS source_column",
        f"nullif(get({split_fields('line')}, ticker_at), '') AS ticker",
    )


def parse_indicator_files(lines: DataFrame) -> DataFrame:
    """Parse ``INDICATOR_FILES`` into one row per line with a valid date; non-numeric values become null."""
    when_clauses = " ".join(
        f"WHEN '{file_name}' THEN '{name}'"
        for file_name, name in INDICATOR_FILES.items()
    )
    lines = lines.filter(f"file_name IN {tuple(INDICATOR_FILES)} AND line_no > 1")
    observations = with_columns(lines, fields="split(line, ',')").selectExpr(
        f"CASE file_name {when_clauses} END AS series",
        "line_no",
        f"{parse_date('fields[0]')} AS obs_date",
        f"{parse_number('get(fields, 1)')} AS obs_value",
    )
    return observations.filter("obs_date IS NOT NULL")


def missing_indicator_files(lines: DataFrame) -> list[str]:
    """Return the names of the ``INDICATOR_FILES`` that are missing, unreadable or empty."""
    headers = lines.filter(
        f"file_name IN {tuple(INDICATOR_FILES)} AND record_no = 0 AND line != ''"
    )
    return sorted(
        INDICATOR_FILES.keys()
        - {name for (name,) in headers.select("file_name").collect()}
    )

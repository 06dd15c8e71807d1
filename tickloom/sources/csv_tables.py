"""CSV files of any layout, read by their own headers with no schema given.

The functions take a table of ``lines``, with further columns if it takes more than its name to tell a file.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.csv_text import split_fields, parse_number
from tickloom.functions.formulas import with_columns, finite_or_null, aggregate_by

log = logging.getLogger(__name__)

# What files write for a missing value.
NULL_VALUES = ("", "NA", "N/A", "n/a", "NaN", "nan", "null", "NULL")
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
PROFILE_METRICS = [
    "total_rows",
    "duplicate_rows",
    "missing_values",
    "min_value",
    "max_value",
]


def _parse_records(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per record, ``texts`` with one text or null for each field of the header, and whether it is ``too_wide``."""
    split = with_columns(
        lines.filter("record_no > 0"),
        fields=split_fields("line"),
        width=f"size({split_fields('header')})",
    )
    padded = "concat(slice(fields, 1, width), array_repeat('', width - size(fields)))"
    texts = f"transform({padded}, field -> IF(field IN {NULL_VALUES}, NULL, field)) AS texts"
    return split.selectExpr(*keys, texts, "size(fields) > width AS too_wide")


def profile_columns(
    lines: DataFrame, keys: Sequence[str] = ("file_name",)
) -> DataFrame:
    """Per file and ``column_no``: the column's name, its ``data_type`` (empty, integer, number or text) and figures.

    Only integer and number columns have extremes. A file without a header, or with a record wider than its header, has
    just column 0 of type ``unreadable``.
    """
    column = [*keys, "column_no"]
    distinct = aggregate_by(
        _parse_records(lines, keys), [*keys, "texts", "too_wide"], copies="count(1)"
    )
    cells = distinct.selectExpr(
        *keys, "too_wide", "copies", "posexplode(texts) AS (position, text)"
    )
    measured = aggregate_by(
        with_columns(cells, column_no="position + 1", value=parse_number("text")),
        column,
        too_wide="bool_or(too_wide)",
        data_type=f"""CASE WHEN count(text) = 0 THEN 'empty' WHEN bool_and(text RLIKE r'{INTEGER_PATTERN}') THEN 'integer'
            WHEN count(value) = count(text) THEN 'number' ELSE 'text' END""",
        total_rows="sum(copies)",
        duplicate_rows="sum(copies - 1)",
        missing_values="sum(IF(text IS NULL, copies, 0))",
        min_value=f"min({finite_or_null('value')})",
        max_value=f"max({finite_or_null('value')})",
    )
    measured = with_columns(
        measured,
        **{
            name: f"IF(data_type = 'text', NULL, {name})"
            for name in PROFILE_METRICS[3:]
        },
    )
    headers = with_columns(
        lines.filter("record_no = 0"), names=split_fields("nullif(header, '')")
    )
    named = headers.selectExpr(
        *keys, "posexplode_outer(names) AS (position, column_name)"
    )
    described = with_columns(named, column_no="coalesce(position, 0) + 1").join(
        measured, column, "left"
    )
    described = described.fillna(
        {
            "too_wide": False,
            "data_type": "empty",
            **dict.fromkeys(PROFILE_METRICS[:3], 0),
        }
    )
    described = with_columns(
        described, unreadable="too_wide OR position IS NULL"
    ).filter("NOT unreadable OR column_no = 1")
    instead = {
        "column_no": "0",
        "column_name": "NULL",
        "data_type": "'unreadable'",
        **dict.fromkeys(PROFILE_METRICS, "NULL"),
    }
    reported = [
        f"IF(unreadable, {value}, {name}) AS {name}" for name, value in instead.items()
    ]
    return described.selectExpr(*keys, *reported)


def load_file(lines: DataFrame, file_name: str) -> DataFrame | None:
    """One file as a table with its own columns and inferred types; None with a warning if missing or unreadable."""
    file = lines.filter(F.col("file_name") == file_name)
    columns = profile_columns(file).orderBy("column_no").collect()
    if not columns or columns[0].data_type == "unreadable":
        log.warning(
            "The file %s is %s", file_name, "unreadable" if columns else "missing"
        )
        return None
    typed = []
    for column in columns:
        fits = (
            column.min_value is not None
            and max(-column.min_value, column.max_value) < 2.0**63
        )
        kind = {"integer": "bigint" if fits else "double", "number": "double"}.get(
            column.data_type, "string"
        )
        typed.append(
            F.col("texts")[column.column_no - 1]
            .try_cast(kind)
            .alias(column.column_name)
        )
    return _parse_records(file, []).select(typed)

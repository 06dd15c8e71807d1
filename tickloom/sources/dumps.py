"""Parse CSV dumps of the intraday feed. Files can be any size, each with its own header and one message per line."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickloom.functions.csv_text import split_fields
from tickloom.functions.formulas import (
    with_columns,
    nullify_non_finite,
    concat_matching_names,
    aggregate_by,
)
from tickloom.operators.bars import PRICE_COLUMNS
from tickloom.operators.joins import join_summary
from tickloom.sources.csv_files import NULL_VALUES

TYPED_COLUMNS = dict(
    ts="timestamp_ntz",
    msg_id="bigint",
    **dict.fromkeys(PRICE_COLUMNS, "double"),
    volume="bigint",
)
DUMP_COLUMNS = ["ticker", *TYPED_COLUMNS]


def parse_dumps(lines_df: DataFrame, percent_encoded: bool = False) -> DataFrame:
    """Parse each data line into ``DUMP_COLUMNS``, with a rejection ``reason`` for invalid rows.

    Columns are matched by header name, ignoring case and order. Tickers are read verbatim with standard CSV quoting,
    or URL-decoded if ``percent_encoded`` is set, which allows line breaks in them. NaN and infinity become null.
    """
    headers_df = with_columns(
        aggregate_by(lines_df, ["header"], lines="count(1)"),
        names=split_fields("lower(header)"),
    )
    layouts_df = headers_df.selectExpr(
        "header",
        "lines",
        "size(names) AS width",
        *(
            f"int(array_position(names, '{name}')) - 1 AS {name}_at"
            for name in DUMP_COLUMNS
        ),
    )
    layouts_df = with_columns(
        layouts_df,
        lacking=concat_matching_names(
            {name: f"{name}_at < 0" for name in DUMP_COLUMNS}
        ),
    )
    df = with_columns(
        join_summary(lines_df.filter("record_no > 0"), layouts_df, ["header"], "lines"),
        fields=split_fields("line"),
    )
    field_exprs = {name: f"get(fields, {name}_at)" for name in DUMP_COLUMNS}
    # The lambda disables whole-stage codegen here, which would generate a method too large for the JVM to compile.
    price_indices = ", ".join(f"{name}_at" for name in PRICE_COLUMNS)
    non_price_types = {
        name: dtype
        for name, dtype in TYPED_COLUMNS.items()
        if name not in PRICE_COLUMNS
    }
    df = with_columns(
        df,
        prices=f"transform(array({price_indices}), place -> try_cast(get(fields, place) AS double))",
        ticker=(
            f"try_url_decode({field_exprs['ticker']})"
            if percent_encoded
            else field_exprs["ticker"]
        ),
        **{
            name: f"try_cast({field_exprs[name]} AS {dtype})"
            for name, dtype in non_price_types.items()
        },
    )
    df = with_columns(
        df, **{name: f"prices[{index}]" for index, name in enumerate(PRICE_COLUMNS)}
    )
    error_exprs = (
        f"IF({name} IS NULL AND {field_exprs[name]} NOT IN {NULL_VALUES}, '{name}', NULL)"
        for name in DUMP_COLUMNS
    )
    df = with_columns(
        df,
        garbled=f"array_join(filter(array({', '.join(error_exprs)}), name -> name IS NOT NULL), ',')",
    )
    reason_expr = f"""CASE
        WHEN lacking != '' THEN concat('header lacks ', lacking)
        WHEN size(fields) != width THEN 'field count differs from the header'
        WHEN ts IS NULL THEN 'missing or invalid time'
        WHEN garbled != '' THEN concat('unreadable: ', garbled)
    END AS reason"""
    return nullify_non_finite(
        df.selectExpr(*DUMP_COLUMNS, "file_name", "line_no", "line", reason_expr)
    )

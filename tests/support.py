"""Test helpers for building small input tables and comparing results."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tickloom.sources.tables import SCHEMAS
from tickloom.specifications import build_specification_query

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def day(number: int) -> dt.date:
    """Return the date `number` days after 2019-01-01."""
    return dt.date(2019, 1, 1) + dt.timedelta(days=number)


def minute_timestamp(number: float) -> dt.datetime:
    """Return the timestamp `number` minutes after midnight on 2021-03-14, a DST transition date."""
    return dt.datetime(2021, 3, 14) + dt.timedelta(minutes=number)


def as_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the named input table's schema, filling missing columns with nulls."""
    columns = (column.split() for column in SCHEMAS[name].split(","))
    return pa.Table.from_pylist(
        list(rows),
        pa.schema([(column, ARROW_TYPES[dtype]) for column, dtype in columns]),
    )


def write_input_file(
    data_dir: Path, name: str, rows: Iterable[Mapping] | pa.Table
) -> str:
    """Append a Parquet part file to an input table and return the data directory."""
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    table = rows if isinstance(rows, pa.Table) else as_table(name, rows)
    pq.write_table(table, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet")
    return str(data_dir)


def make_daily_bars(
    ticker: str, closes: Sequence[float | None], first_id: int = 0, **columns: Sequence
) -> list[dict]:
    """Build daily bars for consecutive days. All prices equal the close unless overridden in `columns`."""
    rows = []
    for index, close in enumerate(closes):
        prices = dict.fromkeys(
            ["open_price", "high_price", "low_price", "close_price", "adj_close"], close
        )
        loaded_at = dt.datetime.combine(day(index), dt.time(18))
        row = {
            "row_id": first_id + index,
            "ticker": ticker,
            "bar_date": day(index),
            "volume": 100,
            "loaded_at": loaded_at,
        }
        rows.append(
            row | prices | {name: values[index] for name, values in columns.items()}
        )
    return rows


def intraday_rows(ticker: str, closes: Sequence[float]) -> list[dict]:
    """Build close-only intraday messages for consecutive minutes."""
    return [
        dict(msg_id=index, ticker=ticker, ts=minute_timestamp(index), close_price=c)
        for index, c in enumerate(closes)
    ]


@contextmanager
def size_limits(spark: SparkSession, **limits: int) -> Iterator[None]:
    """Temporarily lower the library's size thresholds so small tables exercise the large-table code paths."""
    for name, limit in limits.items():
        spark.conf.set(f"spark.tickloom.{name}", str(limit))
    try:
        yield
    finally:
        for name in limits:
            spark.conf.unset(f"spark.tickloom.{name}")


@contextmanager
def counted_jobs(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the IDs of the Spark jobs started in the block."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids += sc.statusTracker().getJobIdsForGroup(group_id)


def sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the input tables in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in SCHEMAS:
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def run_sql_spec(data_dir: str, name: str) -> pa.Table:
    """Run the named SQL specification and return its result."""
    return sql(data_dir, build_specification_query(name))


def assert_tables_equal(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-7,
) -> None:
    """Assert that column names, types and rows match, ignoring row order and comparing floats within `tolerance`."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert len(actual) == len(expected)
    fields = sorted(actual.schema, key=lambda field: pa.types.is_floating(field.type))
    actual, expected = (
        table.sort_by([(field.name, "ascending") for field in fields])
        for table in (actual, expected)
    )
    for field in fields:
        left = actual[field.name]
        right = expected[field.name]
        if pa.types.is_floating(field.type):
            equal = np.isclose(
                left.to_numpy(),
                right.to_numpy(),
                tolerance,
                tolerance / 100,
                equal_nan=True,
            )
        else:
            equal = pc.equal(left, right).fill_null(True).to_numpy()
        mismatches = np.flatnonzero(
            ~equal | (left.is_null().to_numpy() != right.is_null().to_numpy())
        )
        display_columns = list(dict.fromkeys([*actual.column_names[:3], field.name]))
        actual_row, expected_row = (
            table.select(display_columns).take(mismatches[:1]).to_pylist()
            for table in (actual, expected)
        )
        assert not len(
            mismatches
        ), f"{field.name} differs in {len(mismatches)} rows, first: {actual_row} != {expected_row}"

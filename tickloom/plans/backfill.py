"""Jobs that backfill the intraday bar store from very large CSV dumps and query it by ticker and time range."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.formulas import with_columns, aggregate_by
from tickloom.operators.bars import OHLCV
from tickloom.sources import filesystem
from tickloom.sources.dumps import parse_dumps
from tickloom.sources.lines import read_files
from tickloom.sources.store import Span, Store, by_months, open_store
from tickloom.sources.tables import PRICES
from tickloom.sources.workspace import (
    materialize,
    resolve_output_folder,
    temporary_scope,
)

KEYS = ["ticker", "ts"]
SOURCE_SCHEMA = "file_name string, line_no bigint"
STORE_SCHEMA = f"ticker string, ts timestamp_ntz, msg_id bigint, {PRICES}, volume bigint, {SOURCE_SCHEMA}, deliveries bigint"


def _deduplicate_bars(bars_df: DataFrame) -> DataFrame:
    """Keep the first bar per ticker and timestamp, by line number then file name. Pre-aggregates before the shuffle."""
    first_record_expr = f"min(struct(line_no, file_name, msg_id, {', '.join(OHLCV)}))"
    return aggregate_by(
        bars_df, KEYS, first=first_record_expr, deliveries="sum(deliveries)"
    ).select(*KEYS, "first.*", "deliveries")


def load_intraday_dumps(
    spark: SparkSession,
    data_dir: str,
    percent_encoded: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Incrementally load a directory of intraday CSV dumps into ``intraday_store`` and return the full store.

    Each bar records its source file, line number and delivery count. Malformed lines are written to ``quarantine``
    with the reason. Loading is idempotent: a previously loaded file is skipped, or raises ``ValueError`` if its size
    has changed. See ``dumps.parse_dumps`` for the format.
    """
    output_path = resolve_output_folder(spark, output_dir, "load_intraday_dumps")
    store = Store(
        spark,
        f"{output_path}/intraday_store",
        STORE_SCHEMA,
        by_months("ts", 1),
        indexed=KEYS,
    )
    quarantine = Store(
        spark,
        f"{output_path}/quarantine",
        f"{SOURCE_SCHEMA}, reason string, line string",
        partition="0",
    )
    file_sizes = {
        name: size
        for name, size in filesystem.get_file_sizes(spark, data_dir).items()
        if name.endswith(".csv")
    }
    if changed_files := [
        name
        for name, size in file_sizes.items()
        if store.batches.get(name, size) != size
    ]:
        raise ValueError(
            f"These dumps have changed since they were loaded: {', '.join(changed_files)}"
        )
    if pending_files := {
        name: size for name, size in file_sizes.items() if name not in store.batches
    }:
        with temporary_scope():
            parsed_df = parse_dumps(
                read_files(spark, [f"{data_dir}/{name}" for name in pending_files]),
                percent_encoded,
            )
            parsed_df = materialize(
                with_columns(
                    parsed_df, line="IF(reason IS NULL, NULL, line)", deliveries="1L"
                )
            )
            quarantine.upsert(
                parsed_df.filter("reason IS NOT NULL"),
                ["file_name", "line_no"],
                "line_no",
            )
            valid_df = parsed_df.filter("reason IS NULL").select(store.schema.names)
            existing_df = materialize(
                store.read_near(valid_df).join(
                    valid_df.select(KEYS).distinct(), KEYS, "semi"
                )
            )
            store.replace(
                existing_df.select(KEYS),
                _deduplicate_bars(valid_df.unionByName(existing_df)),
                pending_files,
            )
    return store.read()


def read_intraday_range(
    spark: SparkSession,
    data_dir: str,
    tickers: Sequence[str] | None = None,
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """Read the given tickers' bars from ``intraday_store``, between ``start`` (inclusive) and ``end`` (exclusive).

    Files that cannot match are pruned. The remaining files are logged and listed by the result's ``inputFiles()``.
    """
    return open_store(spark, f"{data_dir}/intraday_store").read(
        ticker=tickers, ts=Span(start, end)
    )

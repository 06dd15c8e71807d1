"""Jobs that ingest files, load bars for a ticker universe, and export data."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.arrow import create_local_df
from tickloom.functions.formulas import aggregate_by
from tickloom.operators.bars import DAILY_VALUES, deduplicate_daily_bars, select_bars
from tickloom.operators.indicators import VOLUME_PERIODS
from tickloom.plans import inputs
from tickloom.plans.inputs import SCREEN_END, SCREEN_START
from tickloom.sources import csv_files, csv_tables, filesystem
from tickloom.sources.lines import LINE_SCHEMA, read_folder, unpack
from tickloom.sources.results import (
    load_per_ticker,
    load_result,
    save_per_ticker,
    save_result,
)
from tickloom.sources.tables import read_raw, read_table
from tickloom.sources.workspace import cached, resolve_output_folder

log = logging.getLogger(__name__)

WARM_UP_BARS = max(VOLUME_PERIODS)
PACKED_FOLDERS = ("bar_files", "list_files", "indicator_files")
MAX_NAMES_PER_WARNING = 10


def _read_lines(
    spark: SparkSession, data_dir: str, table: str, folder: str | None
) -> DataFrame:
    return (
        read_folder(spark, folder)
        if folder
        else unpack(read_raw(spark, data_dir, table))
    )


def ingest_bar_files(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Ingest per-ticker CSV files from ``folder`` or the Parquet archive into one typed table.

    Writes valid rows to ``bars``, and rejected files and lines to ``quarantine`` with the rejection reason.
    """
    output_path = resolve_output_folder(spark, output_dir, "ingest_bar_files")
    with cached(
        csv_files.parse_bar_files(_read_lines(spark, data_dir, "bar_files", folder))
    ) as lines:
        rejected = lines.filter("reason IS NOT NULL").select(
            "file_name", "line_no", "reason", "line"
        )
        save_result(rejected, output_path, "quarantine")
        return save_result(
            lines.filter("reason IS NULL").drop("file_name", "line", "reason"),
            output_path,
            "bars",
        )


def check_bar_file_columns(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Check whether each price file in ``folder`` or the Parquet archive has data rows and the OHLCV columns."""
    return csv_files.check_bar_files(_read_lines(spark, data_dir, "bar_files", folder))


def load_ticker_lists(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Load watchlists from ``folder`` or the Parquet archive into one ordered table, using each file's header."""
    return csv_files.parse_ticker_lists(
        _read_lines(spark, data_dir, "list_files", folder)
    )


def load_market_indicators(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Load rate and put/call files from ``folder`` or the Parquet archive into one table; warn if any are missing."""
    lines = _read_lines(spark, data_dir, "indicator_files", folder)
    missing_files = csv_files.missing_indicator_files(lines)
    if missing_files:
        log.warning("Indicator files missing or empty: %s", ", ".join(missing_files))
    return csv_files.parse_indicator_files(lines)


def profile_csv_files(
    spark: SparkSession,
    data_dir: str,
    folders: Sequence[str] | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Infer each CSV file's schema and report the type, missing value count and range of each column.

    Reads from ``folders``, defaulting to the Parquet archives. Missing folders and unreadable files are logged without
    failing the job. Writes ``profile``. Use ``csv_tables.load_file`` to load a single file as a typed table.
    """
    sources = [create_local_df(spark, [], f"{LINE_SCHEMA}, folder string")]
    for folder in PACKED_FOLDERS if folders is None else folders:
        if filesystem.exists(
            spark, f"{data_dir}/{folder}.parquet" if folders is None else folder
        ):
            sources.append(
                _read_lines(spark, data_dir, folder, folders and folder).withColumn(
                    "folder", F.lit(folder)
                )
            )
        else:
            log.warning("The folder %s is missing", folder)
    profile = csv_tables.profile_columns(
        reduce(DataFrame.unionByName, sources), ["folder", "file_name"]
    )
    profile = save_result(
        profile,
        resolve_output_folder(spark, output_dir, "profile_csv_files"),
        "profile",
    )
    unreadable = profile.filter("data_type = 'unreadable'").selectExpr(
        "concat(folder, '/', file_name) AS path"
    )
    if examples := unreadable.orderBy("path").take(MAX_NAMES_PER_WARNING):
        log.warning(
            "%d files are unreadable, such as %s",
            unreadable.count(),
            ", ".join(row.path for row in examples),
        )
    return profile


def load_universe_bars(
    spark: SparkSession,
    data_dir: str,
    list_name: str = "exchange",
    max_stocks: int | None = 25,
    start: str = SCREEN_START,
    end: str = SCREEN_END,
) -> DataFrame:
    """Load raw OHLCV values for a list's first ``max_stocks`` tickers (0 or None for all) over a date range."""
    universe = inputs.load_listed_tickers(spark, data_dir, list_name, max_stocks)
    bars = select_bars(read_raw(spark, data_dir, "daily_bars"), start, end)
    bars = deduplicate_daily_bars(bars).join(universe, "ticker", "semi")
    inputs.log_ticker_warning(
        universe.join(bars.select("ticker").distinct(), "ticker", "anti"),
        "No bars found for",
    )
    return bars.select(
        "ticker",
        "bar_date",
        "high_price",
        "low_price",
        "open_price",
        "close_price",
        "volume",
    )


def universe_coverage(
    spark: SparkSession, data_dir: str, start: str = SCREEN_START, end: str = SCREEN_END
) -> DataFrame:
    """Report coverage before running a screen, flagging listed tickers with no bars or too few to compute features."""
    entries = read_raw(spark, data_dir, "ticker_lists").filter("ticker IS NOT NULL")
    listed_tickers = aggregate_by(
        entries,
        ["list_name", "ticker"],
        entries="count(1)",
        first_entry_id="min(entry_id)",
    )
    coverage = aggregate_by(
        select_bars(read_raw(spark, data_dir, "daily_bars"), start, end),
        ["ticker"],
        dates="count(DISTINCT bar_date)",
        first_date="min(bar_date)",
        last_date="max(bar_date)",
    )
    return listed_tickers.join(coverage, "ticker", "left").selectExpr(
        *listed_tickers.columns,
        "coalesce(dates, 0) AS bar_count",
        "first_date",
        "last_date",
        f"CASE WHEN dates > {WARM_UP_BARS} THEN 'ok' WHEN dates > 0 THEN 'too_short' ELSE 'no_data' END AS status",
    )


def snapshot_bars(
    spark: SparkSession,
    data_dir: str,
    tickers: Sequence[str] | None = None,
    start: str = "2000-01-01",
    end: str = "2025-07-30",
    output_dir: str | None = None,
) -> DataFrame:
    """Save a date range of daily bars as ``snapshot.csv``, one file per ticker, and return them as read back."""
    bars = inputs.daily_bars(spark, data_dir, start, end, tickers)
    output_path = resolve_output_folder(spark, output_dir, "snapshot_bars")
    save_per_ticker(
        bars.select("ticker", "bar_date", *DAILY_VALUES),
        output_path,
        "snapshot.csv",
        ["bar_date"],
    )
    return load_per_ticker(spark, output_path, "snapshot.csv")


def results_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the return series to ``returns.csv`` and ``returns.json``, reload both, and return their union."""
    output_path = resolve_output_folder(spark, output_dir, "results_round_trip")
    reloaded = []
    with cached(read_table(spark, data_dir, "strategy_returns").distinct()) as returns:
        for ext in ("csv", "json"):
            save_result(returns, output_path, f"returns.{ext}")
            reloaded.append(
                load_result(spark, output_path, f"returns.{ext}").selectExpr(
                    f"'{ext}' AS file_format", "*"
                )
            )
    return reloaded[0].unionByName(reloaded[1])

"""Input table loaders shared across jobs."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.formulas import aggregate_by
from tickloom.operators import backtest
from tickloom.operators.bars import (
    deduplicate_daily_bars,
    deduplicate_by_arrival,
    deduplicate_intraday_bars,
    select_bars,
)
from tickloom.sources.tables import read_raw, read_table

log = logging.getLogger(__name__)

# Default date range for the universe screens; the end date is exclusive.
SCREEN_START = "2000-01-01"
SCREEN_END = "2021-11-12"
MAX_TICKERS_PER_WARNING = 20


def daily_bars(
    spark: SparkSession,
    data_dir: str,
    start: str | None = None,
    end: str | None = None,
    tickers: Sequence[str] | None = None,
) -> DataFrame:
    """Load deduplicated daily bars in ``[start, end)``, keeping the first arrival per ticker and date."""
    return deduplicate_daily_bars(
        select_bars(read_table(spark, data_dir, "daily_bars"), start, end, tickers)
    )


def intraday_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load deduplicated intraday bars, keeping the first arrival per ticker and timestamp."""
    return deduplicate_intraday_bars(read_table(spark, data_dir, "intraday_bars"))


def outside_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load deduplicated external predictions, keeping the first arrival per model, ticker and date."""
    deduplicated = deduplicate_by_arrival(
        read_table(spark, data_dir, "signal_feed"), backtest.PREDICTION_KEYS, "row_id"
    )
    return deduplicated.select(
        *backtest.PREDICTION_KEYS, "prediction", "prediction_proba"
    )


def load_external_prediction_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join external model predictions to daily bars for backtesting."""
    runs = (
        read_raw(spark, data_dir, "signal_feed").select(*backtest.RUN_KEYS).distinct()
    )
    return backtest.build_prediction_feed(
        daily_bars(spark, data_dir), outside_predictions(spark, data_dir), runs
    )


def strategy_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load non-null strategy returns, dropping duplicate rows."""
    return (
        read_table(spark, data_dir, "strategy_returns")
        .filter("ret IS NOT NULL")
        .distinct()
    )


def factor_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load non-null factor returns."""
    return read_table(spark, data_dir, "factor_returns").filter("ret IS NOT NULL")


def load_benchmark_returns(
    spark: SparkSession, data_dir: str, factor: str = "market"
) -> DataFrame:
    """Load the return series for a single factor."""
    return (
        factor_returns(spark, data_dir).filter(F.col("factor") == factor).drop("factor")
    )


def load_listed_tickers(
    spark: SparkSession, data_dir: str, list_name: str, max_stocks: int | None = None
) -> DataFrame:
    """Load each ticker and its lowest ``entry_id`` from a list's first ``max_stocks`` entries (0 or None for all)."""
    entries = read_raw(spark, data_dir, "ticker_lists").filter(
        F.col("list_name") == list_name
    )
    if max_stocks:
        entries = entries.orderBy("entry_id").limit(max_stocks)
    return aggregate_by(
        entries.filter("ticker IS NOT NULL"), ["ticker"], entry_id="min(entry_id)"
    )


def log_ticker_warning(tickers: DataFrame, message: str) -> None:
    """Log a warning listing up to ``MAX_TICKERS_PER_WARNING`` tickers, unless ``tickers`` is empty."""
    names = [
        name
        for (name,) in tickers.select("ticker")
        .orderBy("ticker")
        .head(MAX_TICKERS_PER_WARNING + 1)
    ]
    if names:
        log.warning(
            "%s: %s%s",
            message,
            names[:MAX_TICKERS_PER_WARNING],
            " and more" if names[MAX_TICKERS_PER_WARNING:] else "",
        )

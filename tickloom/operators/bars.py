"""Schema validation, deduplication and filtering for bar tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.formulas import with_columns, aggregate_by
from tickloom.operators.partitions import estimate_partition_count

PRICE_COLUMNS = ("open_price", "high_price", "low_price", "close_price")
OHLCV = (*PRICE_COLUMNS, "volume")
DAILY_VALUES = (*PRICE_COLUMNS, "adj_close", "volume")

# Maps lowercase vendor column names to canonical names.
VENDOR_COLUMN_MAP = {
    "date": "bar_date",
    "open": "open_price",
    "high": "high_price",
    "low": "low_price",
    "close": "close_price",
    "adj close": "adj_close",
    "volume": "volume",
}
# A key is hot if it appears at least this many times in a sample of this fraction of the rows.
BUSY_DELIVERIES, SAMPLED_SHARE = 20, 0.001


def normalize_bar_columns(bars: DataFrame) -> DataFrame:
    """Rename columns to their canonical names, ignoring case. Raise on missing OHLCV columns or duplicate names."""
    names = [VENDOR_COLUMN_MAP.get(name.lower(), name.lower()) for name in bars.columns]
    missing = [name for name in OHLCV if name not in names]
    if missing:
        raise ValueError(f"Bars lack required columns: {', '.join(missing)}")
    duplicates = sorted({name for name in names if names.count(name) > 1})
    if duplicates:
        raise ValueError(f"Bars have more than one column for: {', '.join(duplicates)}")
    if names != bars.columns:
        bars = bars.toDF(*names)
    if "bar_date" in names and "adj_close" not in names:
        bars = with_columns(bars, adj_close="double(NULL)")
    return bars


def has_trading_data(bars: DataFrame) -> bool:
    """Return whether ``bars`` is non-empty and has the columns required for trading."""
    try:
        return not normalize_bar_columns(bars).isEmpty()
    except ValueError:
        return False


def deduplicate_by_arrival(
    df: DataFrame, keys: Sequence[str], arrival: str, together: Sequence[str] = ()
) -> DataFrame:
    """Keep the row with the lowest ``arrival`` per key. A key may have any number of duplicates.

    Small tables rely on partial aggregation before the shuffle. That needs a hash table of every key a task reads, so
    large tables are first repartitioned to ``estimate_partition_count`` partitions: by ``together``, the columns to
    co-locate on for the next step, or by all keys if it is empty.
    """
    if num_partitions := estimate_partition_count(df):
        df = prune_hot_key_duplicates(df, keys, arrival).repartition(
            num_partitions, *(together or keys)
        )
    return earliest(df, keys, arrival)


def prune_hot_key_duplicates(
    df: DataFrame, keys: Sequence[str], arrival: str
) -> DataFrame:
    """Drop most duplicates of a large table's hot keys, without shuffling it, to prevent straggler tasks.

    A row is dropped only if a sampled row with the same key arrived earlier, so the earliest row is always kept.
    """
    if not estimate_partition_count(df):
        return df
    sample_stats = aggregate_by(
        df.sample(SAMPLED_SHARE, seed=0),
        keys,
        _early=f"min({arrival})",
        _seen="count(1)",
    )
    joined_df = df.join(
        F.broadcast(sample_stats.filter(f"_seen >= {BUSY_DELIVERIES}")),
        list(keys),
        "left",
    )
    return joined_df.filter(f"({arrival} > _early) IS NOT TRUE").select(
        *(f"`{name}`" for name in df.columns)
    )


def earliest(df: DataFrame, keys: Sequence[str], arrival: str) -> DataFrame:
    """Keep the earliest row per key, like ``deduplicate_by_arrival`` but without repartitioning first."""
    value_exprs = {
        name: f"min_by(`{name}`, {arrival})"
        for name in df.columns
        if name not in (*keys, arrival)
    }
    return aggregate_by(df, keys, **{arrival: f"min({arrival})"}, **value_exprs)


def deduplicate_daily_bars(bars: DataFrame) -> DataFrame:
    """Keep the first bar per ticker and date, which bounds each ticker's row count by the number of calendar days."""
    return deduplicate_by_arrival(
        bars, ["ticker", "bar_date"], "row_id", together=["ticker"]
    )


def deduplicate_intraday_bars(messages: DataFrame) -> DataFrame:
    """Keep the first bar per ticker and timestamp."""
    return deduplicate_by_arrival(messages, ["ticker", "ts"], "msg_id")


def filter_tradable(bars: DataFrame) -> DataFrame:
    """Keep bars with positive open and close prices, which are needed to place and fill orders."""
    return bars.filter("open_price > 0 AND close_price > 0")


def in_date_range(start: str | None, end: str | None) -> Column:
    """Build the predicate ``start <= bar_date < end``. None leaves that side unbounded."""
    start_condition = (
        F.lit(True) if start is None else F.col("bar_date") >= F.to_date(F.lit(start))
    )
    return (
        start_condition
        if end is None
        else start_condition & (F.col("bar_date") < F.to_date(F.lit(end)))
    )


def select_bars(
    bars: DataFrame,
    start: str | None = None,
    end: str | None = None,
    tickers: Sequence[str] | None = None,
) -> DataFrame:
    """Filter daily bars from ``start`` (inclusive) to ``end`` (exclusive), and optionally by ticker."""
    bars = bars.filter(in_date_range(start, end))
    if tickers is not None:
        bars = bars.filter(
            F.col("ticker").isin(
                [tickers] if isinstance(tickers, str) else list(tickers)
            )
        )
    return bars


def with_price(bars: DataFrame) -> DataFrame:
    """Add ``price`` to deduplicated daily bars: the adjusted close, or the close for a ticker that has none."""
    return with_columns(
        bars,
        price="IF(count(adj_close) OVER (PARTITION BY ticker) > 0, adj_close, close_price)",
    )

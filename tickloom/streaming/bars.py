"""Streaming jobs for the live intraday feed."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.formulas import (
    with_columns,
    hour_start,
    month_start,
    concat_matching_names,
    aggregate_by,
)
from tickloom.operators import indicators
from tickloom.operators.bars import OHLCV, PRICE_COLUMNS, deduplicate_intraday_bars
from tickloom.operators.quality import BAR_RULES
from tickloom.operators.rolling import add_rolling
from tickloom.operators.series import CUMULATIVE_FRAME, Series, cut_series
from tickloom.session import run_concurrently
from tickloom.sources.store import (
    Store,
    by_bucket,
    by_hours,
    by_months,
    published_in_order,
    within_span,
)
from tickloom.sources.tables import PRICES, stream_table
from tickloom.sources.workspace import materialize, resolve_output_folder
from tickloom.streaming.runner import Pace, run_batches

BAR_SCHEMA = f"ticker string, ts timestamp_ntz, msg_id bigint, {PRICES}, volume bigint"
# Replacing a bar rewrites this many hours of its ticker bucket. For high-volume feeds, use a day or an hour instead.
PARTITION_HOURS = 7 * 24
MOVING_AVERAGES = {"ma_5": ("close_price", 5), "ma_20": ("close_price", 20)}
# A candle's moving averages need this many preceding candles, and it affects the same number of following ones.
LOOKBACK_CANDLES = max(window_size for _, window_size in MOVING_AVERAGES.values()) - 1
HOUR = ["ticker", "hour_start"]
MONTH = ["ticker", "month"]
FIRST_SIGNAL_BAR = indicators.SLOW_SPAN + indicators.SIGNAL_SPAN
MIN_MSG_ID_EXPR = f"bigint('{-(2**63)}')"


def stream_bar_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
    partition_hours: int = PARTITION_HOURS,
) -> DataFrame:
    """Upsert the first valid message per ticker and timestamp into ``bars``; quarantine invalid ones with a reason."""
    output_path = resolve_output_folder(spark, output_dir, "stream_bar_ingest")
    partitioning = [by_bucket(spark, "ticker"), by_hours("ts", partition_hours)]
    bar_store = Store(
        spark, f"{output_path}/bars", BAR_SCHEMA, partitioning, clock="ts"
    )
    quarantine_store = Store(
        spark,
        f"{output_path}/quarantine",
        f"{BAR_SCHEMA}, reason string",
        partitioning[1:],
        clock="ts",
    )
    rejection_rules = {
        **{f"missing_{name}": f"{name} IS NULL" for name in OHLCV},
        **BAR_RULES,
    }

    def process_batch(batch_df: DataFrame, _: int) -> None:
        checked_df = with_columns(
            batch_df, reason=concat_matching_names(rejection_rules)
        )
        upsert_bars = partial(
            bar_store.upsert,
            checked_df.filter("reason = ''"),
            ["ticker", "ts"],
            "msg_id",
        )
        invalid_df = checked_df.filter("reason != ''")
        run_concurrently(
            spark,
            [
                upsert_bars,
                partial(
                    quarantine_store.upsert,
                    invalid_df,
                    ["ticker", "ts", "msg_id", "reason"],
                    "msg_id",
                ),
            ],
        )

    run_batches(
        stream_table(spark, data_dir, "intraday_bars", pace.files_per_batch),
        process_batch,
        output_path,
        pace,
    )
    return bar_store.read()


def hourly_candles(bars_df: DataFrame) -> DataFrame:
    """Aggregate valid bars into one candle per ticker and ``hour_start``. The input must be deduplicated."""
    valid_condition = " AND ".join(
        [*(f"{name} > 0" for name in PRICE_COLUMNS), "volume >= 0"]
    )
    return aggregate_by(
        bars_df.filter(valid_condition),
        ["ticker", "hour_start"],
        open_price="min_by(open_price, ts)",
        high_price="max(high_price)",
        low_price="min(low_price)",
        close_price="max_by(close_price, ts)",
        volume="sum(volume)",
        bar_count="count(1)",
    )


def _expand_affected_months(
    updated_months_df: DataFrame, counts_df: DataFrame
) -> DataFrame:
    """Extend each ticker's updated months with enough adjacent months to cover ``LOOKBACK_CANDLES`` on either side."""
    other_months_df = counts_df.join(updated_months_df, "ticker", "semi").join(
        updated_months_df, MONTH, "anti"
    )
    series = Series(
        other_months_df.unionByName(updated_months_df, allowMissingColumns=True),
        ["ticker"],
        ["month"],
    )
    series = series.add(
        through=f"sum(coalesce(candles, 0)) {series.over(CUMULATIVE_FRAME)}"
    )
    series = series.add(mark="IF(candles IS NULL, through, NULL)").add_nearest(["mark"])
    distance_expr = "least(through - candles - mark_before, mark_after - through)"
    return series.rows.filter(
        f"candles IS NULL OR {distance_expr} < {LOOKBACK_CANDLES}"
    ).select(*MONTH)


def _add_moving_averages(
    candles_df: DataFrame, updated_hours_df: DataFrame
) -> DataFrame:
    """Add moving averages and flag candles ``affected`` by the updated hours, which may no longer have a candle."""
    series = Series(
        candles_df.join(with_columns(updated_hours_df, touched="true"), HOUR, "full"),
        ["ticker"],
        ["hour_start"],
    )
    series = series.add(number=f"count(bar_count) {series.over(CUMULATIVE_FRAME)}")
    series = series.add(
        affected=f"number - max(IF(touched, number, NULL)) {series.over(CUMULATIVE_FRAME)} <= {LOOKBACK_CANDLES}"
    )
    series = Series(
        series.rows.filter("bar_count IS NOT NULL"), ["ticker"], ["hour_start"]
    )
    return add_rolling(series, MOVING_AVERAGES).result(
        *candles_df.columns, *MOVING_AVERAGES, "affected"
    )


def stream_hourly_bars(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
    partition_hours: int = PARTITION_HOURS,
) -> DataFrame:
    """Incrementally update hourly ``candles`` and their 5- and 20-hour moving averages, correcting for late bars.

    Each batch reads the bars for the hours it updates and the candles within the moving-average window on either side.
    The months to read are looked up in ``candle_counts``, a small table with one row per ticker and month.
    """
    output_path = resolve_output_folder(spark, output_dir, "stream_hourly_bars")
    ticker_bucket = by_bucket(spark, "ticker")
    bar_store = Store(
        spark,
        f"{output_path}/bars",
        BAR_SCHEMA,
        [ticker_bucket, by_hours("ts", partition_hours)],
        clock="ts",
    )
    schema = f"ticker string, hour_start timestamp_ntz, {PRICES}, volume bigint, bar_count bigint"
    schema += "".join(f", {name} double" for name in MOVING_AVERAGES)
    candle_store = Store(
        spark,
        f"{output_path}/candles",
        schema,
        [ticker_bucket, by_months("hour_start", 1)],
    )
    count_store = Store(
        spark,
        f"{output_path}/candle_counts",
        "ticker string, month date, candles bigint",
        ticker_bucket,
    )

    def filter_by_months(df: DataFrame, months_df: DataFrame) -> DataFrame:
        return with_columns(df, month=month_start("hour_start")).join(
            months_df, MONTH, "semi"
        )

    def find_affected_data(
        batch_df: DataFrame,
    ) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return the hours and months a batch updates, and the stored candles needed to recompute moving averages."""
        updated_hours_df = materialize(
            batch_df.selectExpr(
                "ticker", f"{hour_start('ts')} AS hour_start"
            ).distinct()
        )
        updated_months_df = (
            with_columns(updated_hours_df, month=month_start("hour_start"))
            .select(*MONTH)
            .distinct()
        )
        expanded_months_df = materialize(
            _expand_affected_months(
                updated_months_df, count_store.read_near(updated_months_df)
            )
        )
        return (
            updated_hours_df,
            updated_months_df,
            filter_by_months(
                candle_store.read_near(
                    with_columns(expanded_months_df, hour_start="month")
                ),
                expanded_months_df,
            ),
        )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        upsert_bars = partial(bar_store.upsert, batch_df, ["ticker", "ts"], "msg_id")
        updated_hours_df, updated_months_df, stored_candles_df = run_concurrently(
            spark, [partial(find_affected_data, batch_df), upsert_bars]
        )[0]
        hour_starts_df = with_columns(updated_hours_df, ts="hour_start")
        bars_df = bar_store.read_near(hour_starts_df).filter(
            within_span(hour_starts_df, "ts", "ts + INTERVAL 1 HOUR")
        )
        recomputed_df = hourly_candles(
            with_columns(bars_df, hour_start=hour_start("ts"))
        ).join(updated_hours_df, HOUR, "semi")

        other_candles_df = stored_candles_df.select(*recomputed_df.columns).join(
            updated_hours_df, HOUR, "anti"
        )
        merged_df = materialize(
            _add_moving_averages(
                recomputed_df.unionByName(other_candles_df), updated_hours_df
            )
        )
        affected_df = merged_df.filter("affected")
        writes = [
            partial(
                candle_store.replace,
                updated_hours_df.unionByName(affected_df.select(*HOUR)),
                affected_df,
            ),
            partial(
                count_store.replace,
                updated_months_df,
                aggregate_by(
                    filter_by_months(merged_df, updated_months_df),
                    MONTH,
                    candles="count(1)",
                ),
            ),
        ]
        with published_in_order(candle_store, count_store):
            run_concurrently(spark, writes)

    run_batches(
        stream_table(spark, data_dir, "intraday_bars", pace.files_per_batch),
        process_batch,
        output_path,
        pace,
    )
    return candle_store.read()


def advance_macd(messages_df: DataFrame, state_df: DataFrame) -> DataFrame:
    """Update each ticker's MACD from ``state_df`` with new messages, skipping duplicate and out-of-order timestamps.

    Return the crossover bars with their ``signal``, and each ticker's latest bar as its new state.
    """
    new_bars_df = deduplicate_intraday_bars(
        messages_df.filter("close_price > 0").select(
            "ticker", "ts", "msg_id", "close_price"
        )
    )
    combined_df = materialize(
        new_bars_df.unionByName(
            with_columns(state_df, msg_id=MIN_MSG_ID_EXPR), allowMissingColumns=True
        )
    )
    arrival_series = cut_series(combined_df, ["ticker"], ["msg_id"]).add_earlier_max(
        "latest_ts", "ts"
    )
    in_order_df = arrival_series.result(*combined_df.columns, "latest_ts").filter(
        "latest_ts IS NULL OR ts > latest_ts"
    )
    if arrival_series.is_cut:
        series = cut_series(
            materialize(in_order_df),
            ["ticker"],
            ["msg_id"],
            indicators.MACD_LOOKBACK,
            lookahead=1,
        )
    else:
        series = Series(in_order_df, ["ticker"], ["msg_id"])
    series = indicators.add_macd(series.add(price="close_price"), resume=True)
    series = series.add(
        signal=f"IF(bars_seen >= {FIRST_SIGNAL_BAR}, nullif(macd_crossover - {series.lag('macd_crossover')}, 0), NULL)",
        is_latest=f"{series.lead('ts')} IS NULL",
    )
    macd_df = series.result(
        *state_df.columns, "signal", "macd", "macd_signal", "is_latest"
    )
    return macd_df.filter("signal IS NOT NULL OR is_latest")


def stream_macd_signals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Append a buy (1) or sell (-1) to ``signals`` whenever MACD crosses its signal line. Signals are never revised.

    Files must arrive in the order they were sent. Messages are sorted within each batch.
    """
    output_path = resolve_output_folder(spark, output_dir, "stream_macd_signals")
    key_fields = "ticker string, ts timestamp_ntz"
    state_fields = (
        "bars_seen bigint, fast_lag double, slow_lag double, signal_level double"
    )
    signal_fields = "signal int, close_price double, macd double, macd_signal double"
    state_store = Store(
        spark,
        f"{output_path}/state",
        f"{key_fields}, close_price double, {state_fields}",
        by_bucket(spark, "ticker"),
    )
    signal_store = Store(
        spark,
        f"{output_path}/signals",
        f"{key_fields}, {signal_fields}",
        by_months("ts", 1),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # State is committed last, so an interrupted batch is retried from the same state.
        if state_store.batches.get("stream", -1) >= batch_id:
            return
        tickers_df = batch_df.select("ticker").distinct()
        macd_df = materialize(
            advance_macd(
                batch_df,
                state_store.read_near(tickers_df).join(tickers_df, "ticker", "semi"),
            )
        )
        if signal_store.batches.get("stream", -1) < batch_id:
            signal_store.append(
                macd_df.filter("signal IS NOT NULL"), {"stream": batch_id}
            )
        state_store.replace(
            tickers_df, macd_df.filter("is_latest"), {"stream": batch_id}
        )

    run_batches(
        stream_table(spark, data_dir, "intraday_bars", pace.files_per_batch),
        process_batch,
        output_path,
        pace,
    )
    return signal_store.read()

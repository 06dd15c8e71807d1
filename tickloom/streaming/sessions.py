"""Sessionize the live feed and finalize sessions as the watermark advances.

Spark's watermark advances only between micro-batches, so on its own it would make lateness depend on batch boundaries.
A first stage therefore checks each message for lateness against all messages sent before it, and pre-aggregates the
on-time ones into a few *session events* per ticker, stored in ``marks``. These events are never behind the watermark
of the second stream, where Spark's session windows merge them, append a session once the watermark has passed it, and
evict its state.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.formulas import with_columns, aggregate_by
from tickloom.operators.bars import OHLCV, PRICE_COLUMNS, deduplicate_intraday_bars
from tickloom.operators.series import cut_series
from tickloom.sources import filesystem
from tickloom.sources.store import Store, by_months
from tickloom.sources.tables import PRICES, stream_table
from tickloom.sources.workspace import (
    materialize,
    resolve_output_folder,
    temporary_scope,
)
from tickloom.streaming.bars import BAR_SCHEMA
from tickloom.streaming.runner import Pace, run_batches, run_writer

MICROS_PER_MINUTE = 60_000_000
# Shift the epoch this many days before 1970, since Spark treats pre-epoch event times as late.
EPOCH_OFFSET_DAYS = 4_000_000
SESSION_EVENT_SCHEMA = (
    f"ticker string, ts timestamp_ntz, bar_count bigint, {PRICES}, volume bigint"
)
# These aggregations apply to both bars and session events, given a timestamp and a ``bar_count``.
SESSION_AGGREGATIONS = {
    "first_ts": "min(ts)",
    "last_ts": "max(ts)",
    "bar_count": "sum(bar_count)",
    "open_price": "min_by(open_price, ts)",
    "high_price": "max(high_price)",
    "low_price": "min(low_price)",
    "close_price": "max_by(close_price, ts)",
    "volume": "sum(volume)",
}


def _to_micros_expr(ts_col: str) -> str:
    """Return SQL for an exchange timestamp in microseconds since the shifted epoch.

    Unlike ``timestampdiff``, the expression does not depend on the Spark session time zone.
    """
    minutes = f"(unix_date(date({ts_col})) + {EPOCH_OFFSET_DAYS}L) * 1440 + hour({ts_col}) * 60 + minute({ts_col})"
    return f"(({minutes}) * {MICROS_PER_MINUTE} + bigint(extract(SECOND FROM {ts_col}) * 1000000))"


@dataclass(frozen=True)
class SessionRules:
    """Session gap and allowed lateness.

    Inactivity longer than ``gap_minutes`` ends a session. A message is late if its event time is more than
    ``lateness_minutes`` behind that of a message sent before it.
    """

    gap_minutes: int = 30
    lateness_minutes: int = 60

    def __post_init__(self) -> None:
        if self.gap_minutes <= 0 or self.lateness_minutes < 0:
            raise ValueError(
                "The gap must be positive, and the lateness must not be negative"
            )


class _WatermarkDeduplicator:
    """Deduplicates on-time bars and quarantines late ones, keeping state only for bars within the allowed lateness."""

    def __init__(self, spark: SparkSession, output: str, rules: SessionRules):
        self.rules, self.marks = rules, f"{output}/marks"
        self.quarantine = Store(
            spark,
            f"{output}/quarantine",
            f"{BAR_SCHEMA}, minutes_late double",
            by_months("ts"),
        )
        self.recent = Store(
            spark,
            f"{output}/recent_bars",
            "ticker string, ts timestamp_ntz",
            partition="0",
        )
        if self.recent.batches.get("rules", asdict(rules)) != asdict(rules):
            raise ValueError(
                f"The sessions at {output} follow other rules: {self.recent.batches['rules']}"
            )
        filesystem.make_folder(spark, self.marks)

    @property
    def highest(self) -> int:
        """The maximum event time seen so far, in microseconds as computed by ``_to_micros_expr``."""
        return self.recent.batches.get("highest", 0)

    def steps(self, first_id: int, last_id: int, num_steps: int) -> list[int]:
        """Split an id range into ``num_steps`` steps and return the pending end ids, any interrupted step first."""
        started_end_id = self.quarantine.batches.get("through", first_id - 1)
        end_ids = {
            max(first_id + (last_id - first_id) * step // num_steps, started_end_id)
            for step in range(1, num_steps + 1)
        }
        return sorted(
            end_id
            for end_id in {started_end_id, *end_ids}
            if end_id > self.recent.batches.get("through", first_id - 1)
        )

    @temporary_scope()
    def admit(self, messages: DataFrame, end_id: int) -> None:
        """Process new messages up to and including ``end_id``. State is committed last, so retries are deterministic."""
        micros_expr = _to_micros_expr("ts")
        lateness_micros = self.rules.lateness_minutes * MICROS_PER_MINUTE
        new_messages = messages.filter(
            f"msg_id BETWEEN {self.recent.batches.get('through', -(2**63) - 1) + 1}L AND {end_id}L"
        )
        new_messages = materialize(
            with_columns(
                new_messages.select("ticker", "ts", "msg_id", *OHLCV).distinct(),
                clock=micros_expr,
                feed="true",
            )
        )
        with_running_max = cut_series(
            new_messages, ["feed"], ["msg_id"]
        ).add_earlier_max("ahead", "clock")
        with_lag = materialize(
            with_running_max.result(
                *new_messages.columns,
                f"greatest(ahead, {self.highest}L) - clock AS lag",
            )
        )
        if self.quarantine.batches.get("through") != end_id:
            late = with_columns(
                with_lag.filter(f"lag > {lateness_micros}"),
                minutes_late=f"lag / {MICROS_PER_MINUTE}",
            )
            self.quarantine.append(late, {"through": end_id})

        on_time = with_lag.filter(f"lag <= {lateness_micros}")
        seen_keys = self.recent.read()
        bars = deduplicate_intraday_bars(on_time).join(
            seen_keys, ["ticker", "ts"], "anti"
        )
        _marks(bars, self.rules).write.mode("append").parquet(self.marks)
        max_event_time = max(
            self.highest, with_lag.selectExpr("max(clock)").first()[0] or 0
        )
        retained_keys = (
            seen_keys.union(on_time.select("ticker", "ts"))
            .filter(f"{micros_expr} >= {max_event_time - lateness_micros}")
            .distinct()
        )
        self.recent.overwrite(
            retained_keys,
            {"through": end_id, "highest": max_event_time, "rules": asdict(self.rules)},
        )


def _marks(bars: DataFrame, rules: SessionRules) -> DataFrame:
    """Pre-aggregate bars into at most two session events per ticker and gap-length time bucket.

    Bars in one bucket always share a session, so events at the first and last timestamps can represent them all.
    This limits skew: even a very active ticker sends few rows to the task that holds its sessions.
    """
    bucketed = with_columns(
        bars,
        bar_count="1L",
        stretch=f"{_to_micros_expr('ts')} DIV {rules.gap_minutes * MICROS_PER_MINUTE}",
    )
    aggregated = aggregate_by(bucketed, ["ticker", "stretch"], **SESSION_AGGREGATIONS)
    events = with_columns(
        aggregated, ts="explode(array_distinct(array(first_ts, last_ts)))"
    )
    additive_exprs = {
        name: f"IF(ts = first_ts, {name}, NULL)" for name in ("bar_count", "volume")
    }
    return with_columns(events, **additive_exprs).select(
        "ticker", "ts", "bar_count", *PRICE_COLUMNS, "volume"
    )


def sessionize(events: DataFrame, rules: SessionRules) -> DataFrame:
    """Aggregate streaming or static session events into sessions, dropping duplicates written by a retried step."""
    timestamped = with_columns(
        events, event_time=f"timestamp_micros({_to_micros_expr('ts')})"
    )
    # Spark treats a row exactly at the watermark as late, so add one millisecond to the allowed lateness.
    timestamped = timestamped.withWatermark(
        "event_time", f"{rules.lateness_minutes} minutes 1 millisecond"
    )
    window = F.session_window("event_time", f"{rules.gap_minutes} minutes")
    sessions = aggregate_by(
        timestamped.dropDuplicates(["ticker", "event_time"]),
        ["ticker", window],
        **SESSION_AGGREGATIONS,
    )
    return sessions.drop("session_window")


def stream_feed_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
    rules: SessionRules = SessionRules(),
    steps: int = 3,
) -> DataFrame:
    """Sessionize each ticker's live feed, append closed sessions to ``sessions``, and return both closed and open ones.

    Late messages go to ``quarantine``. Files must arrive in send order, so an id lower than one from an earlier batch
    is treated as a duplicate. Each batch is processed in message id order, split into the given number of ``steps``.
    """
    if steps < 1:
        raise ValueError(f"A batch takes at least one step, not {steps}")
    output = resolve_output_folder(spark, output_dir, "stream_feed_sessions")
    deduplicator = _WatermarkDeduplicator(spark, output, rules)
    closed_folder = f"{output}/sessions"
    session_stream = sessionize(
        spark.readStream.schema(SESSION_EVENT_SCHEMA).parquet(deduplicator.marks), rules
    )
    filesystem.make_folder(spark, closed_folder)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        first_id, last_id = batch_df.selectExpr("min(msg_id)", "max(msg_id)").first()
        pending_end_ids = (
            [] if first_id is None else deduplicator.steps(first_id, last_id, steps)
        )
        # After a restart, a batch may already be deduplicated while its sessions have yet to be closed.
        for end_id in pending_end_ids or [None]:
            if end_id is not None:
                deduplicator.admit(batch_df, end_id)
            run_writer(
                session_stream.writeStream.format("parquet").option(
                    "path", closed_folder
                ),
                f"{output}/closing",
                Pace(),
            )

    run_batches(
        stream_table(spark, data_dir, "intraday_bars", pace.files_per_batch),
        process_batch,
        output,
        pace,
    )
    closed_sessions = spark.read.schema(session_stream.schema).parquet(closed_folder)
    events = spark.read.schema(SESSION_EVENT_SCHEMA).parquet(deduplicator.marks)
    events = events.join(
        aggregate_by(closed_sessions, ["ticker"], closed_until="max(last_ts)"),
        "ticker",
        "left",
    )
    sessions = closed_sessions.unionByName(
        sessionize(events.filter("closed_until IS NULL OR ts > closed_until"), rules)
    )
    timeout_micros = (rules.gap_minutes + rules.lateness_minutes) * MICROS_PER_MINUTE
    return with_columns(
        sessions,
        is_closed=f"{deduplicator.highest}L - {_to_micros_expr('last_ts')} > {timeout_micros}",
    )

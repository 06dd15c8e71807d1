"""Start streaming queries and await their termination."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tickloom.sources.workspace import temporary_scope


@dataclass(frozen=True)
class Pace:
    """Maximum files per micro-batch (None: all new files) and trigger interval (None: stop after available data)."""

    files_per_batch: int | None = None
    poll_seconds: float | None = None


def run_writer(writer: DataStreamWriter, folder: str, trigger_config: Pace) -> None:
    """Run a streaming query until it terminates, checkpointing under ``folder``."""
    trigger = (
        {"processingTime": f"{trigger_config.poll_seconds} seconds"}
        if trigger_config.poll_seconds
        else {"availableNow": True}
    )
    query = (
        writer.option("checkpointLocation", f"{folder}/stream_progress")
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def run_batches(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    folder: str,
    trigger_config: Pace,
) -> None:
    """Call ``process_batch`` with each micro-batch's new or updated rows and its batch ID."""
    run_writer(
        stream_df.writeStream.outputMode("update").foreachBatch(
            temporary_scope()(process_batch)
        ),
        folder,
        trigger_config,
    )

"""Streams reach the batch result although rows come in several batches and the job is stopped in the middle of one."""

import pytest
from pyspark.errors import StreamingQueryException

from tests import odd_tables
from tests.support import (
    assert_tables_equal,
    write_input_file,
    size_limits,
    run_sql_spec,
)
from tickloom.models.pooled import score
from tickloom.models.registry import load_models
from tickloom.sources import results
from tickloom.sources.tables import FACTOR_FEATURES, read_table
from tickloom.streaming import bars, scoring, signals
from tickloom.streaming.runner import Pace

# Each job, the tables that it follows, and a table before whose update it is stopped.
STREAMS = [
    (bars.stream_bar_ingest, ["intraday_bars"], "quarantine"),
    (bars.stream_hourly_bars, ["intraday_bars"], "candles"),
    (bars.stream_hourly_bars, ["intraday_bars"], "candle_counts"),
    (bars.stream_macd_signals, ["intraday_bars"], "state"),
    (signals.stream_entry_signals, ["daily_bars", "signal_feed"], "candidates"),
    (signals.stream_open_positions, ["daily_bars", "signal_feed"], "positions"),
    (signals.stream_open_positions, ["daily_bars", "signal_feed"], "checkpoints"),
    (signals.stream_model_accuracy, ["signal_feed"], "accuracy"),
    (signals.stream_drawdown_monitor, ["account_equity"], "accounts"),
]


@pytest.mark.parametrize(
    ("job", "followed", "last_table"), STREAMS, ids=[table for _, _, table in STREAMS]
)
def test_a_stream_resumes_with_nothing_lost_or_counted_twice(
    spark, tmp_path, monkeypatch, job, followed, last_table
):
    data_dir = tmp_path / "data"
    output = str(tmp_path / "output")
    complete = results.complete_version
    tables = dict(odd_tables.build())
    if job is bars.stream_macd_signals:
        tables["intraday_bars"] = tables["intraday_bars"].sort_by("msg_id")
    for name, table in tables.items():
        write_input_file(
            data_dir,
            name,
            table.slice(0, len(table) // 3) if name in followed else table,
        )
    assert_tables_equal(
        job(spark, str(data_dir), output), run_sql_spec(data_dir, job.__name__)
    )

    def stop_before_the_last_table(spark, path, manifest):
        if f"/{last_table}/" in path:
            raise OSError("stopped")
        complete(spark, path, manifest)

    for name in followed:
        write_input_file(data_dir, name, tables[name].slice(len(tables[name]) // 3))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(results, "complete_version", stop_before_the_last_table)
        job(spark, str(data_dir), output)
    assert_tables_equal(
        job(spark, str(data_dir), output), run_sql_spec(data_dir, job.__name__)
    )


def test_many_small_batches_in_any_order_land_the_same_bars(spark, tmp_path):
    messages = odd_tables.build()["intraday_bars"]
    for first in range(0, len(messages), 700):
        data_dir = write_input_file(
            tmp_path, "intraday_bars", messages.slice(first, 700)
        )
    landed = bars.stream_bar_ingest(
        spark, data_dir, str(tmp_path / "output"), Pace(files_per_batch=1)
    )
    assert_tables_equal(landed, run_sql_spec(data_dir, "stream_bar_ingest"))
    assert len(results.list_versions(spark, str(tmp_path / "output/bars"))) == 5


def test_macd_carries_on_from_a_cut_inside_its_warm_up_into_a_segmented_batch(
    spark, tmp_path
):
    messages = odd_tables.build()["intraday_bars"].sort_by("msg_id")
    output = str(tmp_path / "output")
    bars.stream_macd_signals(
        spark,
        write_input_file(tmp_path, "intraday_bars", messages.slice(0, 315)),
        output,
    )
    with size_limits(spark, segmentRows=64):
        raised = bars.stream_macd_signals(
            spark,
            write_input_file(tmp_path, "intraday_bars", messages.slice(315)),
            output,
        )
    assert_tables_equal(raised, run_sql_spec(tmp_path, "stream_macd_signals"))


def test_streamed_scores_equal_those_of_the_stored_model(spark, tmp_path):
    rows = odd_tables.build()["training_rows"]
    output = str(tmp_path / "output")
    scoring.stream_model_scoring(
        spark, write_input_file(tmp_path, "training_rows", rows.slice(0, 600)), output
    )
    write_input_file(tmp_path, "training_rows", rows.slice(600, 300))
    data_dir = write_input_file(tmp_path, "training_rows", rows.slice(900))
    streamed = scoring.stream_model_scoring(
        spark, data_dir, output, Pace(files_per_batch=1)
    )

    complete = read_table(spark, data_dir, "training_rows").dropna(
        subset=FACTOR_FEATURES
    )
    expected = score(
        complete, {"probability": load_models(spark, output)["forest"]}
    ).selectExpr(
        "sample_id",
        "int(probability > 0.5) AS prediction",
        "probability",
        "probability >= 0.6 AS may_enter",
    )
    assert_tables_equal(streamed.select(*expected.columns), expected, tolerance=0)
    set_aside = spark.read.parquet(f"{output}/scores").filter(
        "status = 'set_aside' AND missing_features != ''"
    )
    assert set_aside.count() == len(rows) - complete.count() > 0

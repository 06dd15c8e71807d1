"""Tests that rows per task stay bounded when the input is too large for the session's shuffle partitions."""

from pathlib import Path

import pytest

from tests.support import (
    assert_tables_equal,
    make_daily_bars,
    write_input_file,
    size_limits,
)
from tickloom.operators import shared_cash
from tickloom.operators.bars import deduplicate_by_arrival, prune_hot_key_duplicates
from tickloom.operators.features import FeatureSet
from tickloom.operators.joins import salted_join
from tickloom.operators.strategy import Strategy
from tickloom.plans import backtests, features, inputs, portfolios
from tickloom.sources.workspace import materialize


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("universe")
    closes = [50 + (i * 37 % 11) / 3 for i in range(70)]
    columns = {"high_price": [60.0] * 70, "volume": range(1, 71)}
    bars = [
        row
        for i in range(100)
        for row in make_daily_bars(f"T{i}", closes, 100 * i, **columns)
    ]
    write_input_file(
        input_dir,
        "signal_feed",
        [dict(row, model_name="m", prediction=1, prediction_proba=0.9) for row in bars],
    )
    return write_input_file(input_dir, "daily_bars", bars)


def assert_bounded(spark, build_df):
    with size_limits(spark, taskBytes=2_000):
        rows = build_df().selectExpr("*", "spark_partition_id() AS task").toArrow()
    assert len(rows) and rows["task"].to_pandas().value_counts().max() < len(rows) / 8
    assert_tables_equal(rows.drop_columns("task"), build_df(), tolerance=0)


def test_backtest_run_partitions_scale_with_input_size(spark, data_dir):
    assert_bounded(spark, lambda: inputs.load_external_prediction_feed(spark, data_dir))


def test_feature_matrix_partitions_scale_with_input_size(spark, data_dir):
    assert_bounded(
        spark,
        lambda: features.feature_matrix(
            spark, data_dir, FeatureSet((5,), (1, 5), (1,), (5,))
        ),
    )


@pytest.mark.parametrize("read", [inputs.daily_bars, inputs.outside_predictions])
def test_deduplication_uses_bounded_partitions(spark, data_dir, read):
    assert_bounded(spark, lambda: read(spark, data_dir))


def test_salted_join_partitions_scale_with_input_size(spark, data_dir):
    bars = spark.read.parquet(f"{data_dir}/daily_bars.parquet")
    assert_bounded(
        spark,
        lambda: salted_join(
            bars, bars.select("ticker").distinct(), ["ticker"], ["bar_date"], 4
        ),
    )


def test_shared_account_runs_are_collected_in_bounded_partitions(spark, data_dir):
    bars = shared_cash.signal_bars(
        inputs.load_external_prediction_feed(spark, data_dir), Strategy()
    )
    with size_limits(spark, taskBytes=100):
        runs = shared_cash._collect_run_bars(bars, bars.where("enters"))
        rows = runs.selectExpr(
            "size(bars) AS bars", "spark_partition_id() AS task"
        ).toArrow()
    assert (
        rows["bars"].to_pylist() == [70] * 100
        and rows["task"].to_pandas().value_counts().max() < 100 / 8
    )


def test_hot_key_is_pruned_before_shuffle_and_keeps_first_row(spark):
    skewed_df = materialize(
        spark.range(200_000).selectExpr(
            "least(id, 50) AS key", "id AS arrival", "-id AS value"
        )
    )
    with size_limits(spark, taskBytes=100_000):
        assert prune_hot_key_duplicates(skewed_df, ["key"], "arrival").count() < 20_000
        assert sorted(
            deduplicate_by_arrival(skewed_df, ["key"], "arrival").collect()
        ) == [(key, key, -key) for key in range(51)]


BACKTESTS = [
    backtests.trade_ledger,
    backtests.backtest_risk_stats,
    backtests.backtest_summary,
    backtests.long_flat_backtest,
    backtests.trade_fills,
    backtests.slippage_sensitivity,
    portfolios.shared_cash_backtest,
    backtests.kelly_stakes,
]


@pytest.mark.parametrize("job", BACKTESTS)
def test_backtest_results_are_unchanged_by_task_size_limit(spark, odd_dir, job):
    file_sizes = [
        Path(odd_dir, f"{name}.parquet/part-0.parquet").stat().st_size
        for name in ("daily_bars", "signal_feed")
    ]
    with size_limits(spark, taskBytes=min(file_sizes) // 9):
        bounded = job(spark, odd_dir).toArrow()
    assert len(bounded)
    assert_tables_equal(bounded, job(spark, odd_dir))

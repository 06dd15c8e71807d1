import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from numpy.lib.stride_tricks import sliding_window_view
from numpy.testing import assert_allclose

from tests.support import size_limits
from tickloom.operators import indicators
from tickloom.operators.rolling import (
    add_decayed_sums,
    add_rolling,
    add_window_rules,
    numpy_rule,
)
from tickloom.operators.series import Series, cut_series
from tickloom.plans.features import intraday_feature_matrix


def make_prices_df(spark, prices, times=None):
    times = np.arange(len(prices)) if times is None else times
    columns = {
        "key": ["hot"] * len(prices),
        "t": times,
        "price": pa.array(prices, pa.float64(), from_pandas=True),
    }
    return spark.createDataFrame(pa.table(columns))


def to_sorted_pandas(series, *columns):
    return series.result("t", *columns).toArrow().sort_by("t").to_pandas()


@pytest.mark.parametrize(
    "limits", [{"segmentRows": 500}, {"segmentRows": 16, "maxMarks": 600}]
)
def test_skewed_series_is_split_into_balanced_overlapping_segments(spark, limits):
    times = np.concatenate([np.arange(100) * 10**12, 10**15 + np.arange(19_900)])
    with size_limits(spark, **limits):
        series = cut_series(
            make_prices_df(spark, np.ones(20_000), times),
            ["key"],
            ["t"],
            lookback=40,
            lookahead=3,
        )
    sizes = [size for _, size in series.rows.groupBy("_segment").count().collect()]
    assert 20 < len(sizes) < 60 and max(sizes) < 1500

    series = series.add(
        back=series.lag("t", 40),
        ahead=series.lead("t", 3),
        place=series.position,
        size=series.length,
    )
    rows = to_sorted_pandas(
        series.add_running_total("total", "price"),
        "back",
        "ahead",
        "place",
        "size",
        "total",
    )
    assert_allclose(rows.back, pd.Series(times).shift(40), rtol=0)
    assert_allclose(rows.ahead, pd.Series(times).shift(-3), rtol=0)
    assert list(rows.place) == list(rows.total) == list(range(1, 20_001))
    assert set(rows["size"]) == {20_000}


def test_short_series_are_not_segmented(spark):
    assert not cut_series(make_prices_df(spark, np.ones(5000)), ["key"], ["t"]).is_cut


def test_exponential_averages_use_full_history_across_segments(spark):
    prices = 100 * np.exp(np.random.default_rng(1).normal(0, 0.01, 30_000).cumsum())
    prices[0], prices[14_000:21_000] = 1e30, prices[14_000]
    with size_limits(spark, segmentRows=3000):
        series = cut_series(
            make_prices_df(spark, prices), ["key"], ["t"], indicators.rsi_lookback()
        )
    assert series.is_cut
    rows = to_sorted_pandas(
        indicators.add_rsi(indicators.add_macd(series)),
        "ema_26",
        "macd_signal",
        "rsi_14",
    )

    def compute_ema(values, span):
        return (
            pd.Series(values)
            .ewm(alpha=2 / (span + 1), adjust=False, min_periods=span)
            .mean()
        )

    assert_allclose(rows.ema_26, compute_ema(prices, 26), rtol=1e-11)
    assert_allclose(
        rows.macd_signal,
        compute_ema(compute_ema(prices, 12) - compute_ema(prices, 26), 9),
        rtol=1e-9,
        atol=1e-11,
    )
    gains_and_losses = np.column_stack(
        [np.diff(prices).clip(0), (-np.diff(prices)).clip(0)]
    )
    averages = [gains_and_losses[:14].mean(axis=0)]
    for change in gains_and_losses[14:]:
        averages.append((13 * averages[-1] + change) / 14)
    assert_allclose(
        rows.rsi_14[14:],
        [100 * gain / (gain + loss) for gain, loss in averages],
        rtol=1e-9,
    )


def test_fast_decay_does_not_overflow(spark):
    series = add_decayed_sums(
        Series(make_prices_df(spark, np.ones(1000)), ["key"], ["t"]),
        total=("price", 0.1),
    )
    assert_allclose(
        to_sorted_pandas(series, "total").total,
        (1 - 0.1 ** np.arange(1, 1001)) / 0.9,
        rtol=1e-12,
    )


def test_rolling_statistics_are_numerically_stable_across_window_sizes(spark):
    prices = 1e6 + np.random.default_rng(2).normal(0, 1e-3, 900)
    prices[[3, 500]], prices[40], prices[700:] = np.nan, 1e15, 0.1
    window_sizes = [2, 11, 22, 53, 97, 126]
    series = add_rolling(
        Series(make_prices_df(spark, prices), ["key"], ["t"]),
        {f"mean_{size}": ("price", size) for size in [1, *window_sizes]},
        {f"spread_{size}": ("price", size) for size in [1, *window_sizes]},
    )
    rows = series.rows.toArrow().sort_by("t").to_pandas()
    assert_allclose(rows.mean_1, prices)
    assert rows.spread_1.isna().all()
    for size in window_sizes:
        windows = sliding_window_view(
            np.concatenate([np.full(size - 1, np.nan), prices]), size
        )
        assert_allclose(rows[f"mean_{size}"], windows.mean(axis=1), rtol=1e-13)
        assert_allclose(
            rows[f"spread_{size}"], windows.std(axis=1, ddof=1), rtol=1e-6, atol=1e-15
        )
        assert (rows[f"mean_{size}"].iloc[-1], rows[f"spread_{size}"].iloc[-1]) == (
            0.1,
            0,
        )


def test_window_rules_support_numpy_functions(spark):
    rules = {
        "span": (3, numpy_rule(lambda windows: windows.max(axis=1) - windows[:, 0]))
    }
    series = add_window_rules(
        Series(make_prices_df(spark, [4.0, 9.0, 5.0, 1.0]), ["key"], ["t"]),
        "price",
        rules,
    )
    assert_allclose(to_sorted_pandas(series, "span").span, [np.nan, np.nan, 5, 0])


def test_segmented_feature_matrix_scans_input_once(spark, odd_dir):
    with size_limits(spark, segmentRows=64):
        plan = (
            intraday_feature_matrix(spark, odd_dir)
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    assert (
        "_segment" in plan
        and sum("NOT ticker" in scan or "NOT (ticker" in scan for scan in scans) == 1
    )
    assert len(scans) <= 9

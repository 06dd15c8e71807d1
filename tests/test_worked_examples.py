"""Test jobs against hand-computed results on small tables that include nulls, duplicates and ties."""

import datetime as dt
import math
from statistics import stdev

import pytest
from pytest import approx

from tests.support import (
    make_daily_bars,
    day,
    intraday_rows,
    write_input_file,
    minute_timestamp,
)
from tickloom.plans import backtests, datasets, features, loading, quality, risk

NAN = float("nan")


def columns(df, *sort_columns):
    """Collect a DataFrame as a dict of column lists, sorted by the given columns."""
    return (
        df.toArrow().sort_by([(name, "ascending") for name in sort_columns]).to_pydict()
    )


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def messages(closes, **overrides):
    """Build intraday bars for one ticker, with a duplicate of the first bar."""
    bars = [
        row | {name: values[row["msg_id"]] for name, values in overrides.items()}
        for row in intraday_rows("A", closes)
    ]
    return [*bars, bars[0]]


def make_predictions(model, ticker, values, first_id=0):
    common = {"model_name": model, "ticker": ticker, "prediction_proba": 0.9}
    return [
        dict(common, row_id=first_id + i, bar_date=day(i), prediction=value)
        for i, value in enumerate(values)
    ]


def make_revised_bar(ticker):
    """Build a late-arriving duplicate of a ticker's first daily bar, which deduplication should drop."""
    return make_daily_bars(ticker, [999.0], first_id=9_000)


def returns(values, dates=None):
    """Build one return series, with a duplicate of the first record."""
    records = [
        dict(series_id=1, ret_date=date, ret=ret)
        for date, ret in zip(dates or map(day, range(999)), values)
    ]
    return [*records, records[0]]


def test_universe_coverage(spark, tmp_path):
    write_input_file(
        tmp_path,
        "daily_bars",
        make_daily_bars("A", [None] * 253)
        + make_daily_bars("B", [1.0] * 252, 300)
        + make_revised_bar("B"),
    )
    entries = [
        dict(entry_id=i, list_name="core", ticker=ticker)
        for i, ticker in enumerate(["B", "A", None, "B", "a"])
    ]
    assert rows(
        loading.universe_coverage(
            spark, write_input_file(tmp_path, "ticker_lists", entries)
        )
    ) == [
        ("core", "A", 1, 1, 253, day(0), day(252), "ok"),
        ("core", "B", 2, 0, 252, day(0), day(251), "too_short"),
        ("core", "a", 1, 4, 0, None, None, "no_data"),
    ]


@pytest.mark.parametrize("job", [quality.quality_outliers, quality.daily_outliers])
def test_value_on_iqr_bound_is_not_an_outlier(spark, tmp_path, job):
    # Nine valid values with Q1 = 2 and Q3 = 6, so the IQR bounds are -4 and 12.
    closes = [-4.0, 0, 2, 2, 3, 6, 6, 12, 12.5, None, NAN]
    write_input_file(tmp_path, "daily_bars", make_daily_bars("A", closes))
    result_df = job(
        spark, write_input_file(tmp_path, "intraday_bars", intraday_rows("A", closes))
    ).filter("column_name = 'close_price'")
    assert rows(result_df) == [("A", "close_price", 9, 2, 6, 1, 1, 1)]


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (quality.clean_forward_fill, [10, 10, 40, 10, 10]),
        (quality.clean_interpolate, [None, 10, 25, 10, 10]),
    ],
)
def test_dropped_correction_still_fills_missing_values(spark, tmp_path, job, expected):
    correction = dict(msg_id=9, ticker="A", ts=minute_timestamp(1), close_price=40.0)
    data_dir = write_input_file(
        tmp_path,
        "intraday_bars",
        [*messages([None, 10.0, NAN, 10.0, None]), correction],
    )
    cleaned = columns(job(spark, data_dir), "ts")
    assert (cleaned["msg_id"], cleaned["close_price"], cleaned["open_price"]) == (
        [0, 1, 2, 3, 4],
        expected,
        [None] * 5,
    )


def test_cleaning_daily_bars(spark, tmp_path):
    write_input_file(
        tmp_path,
        "daily_bars",
        make_daily_bars("A", [None, 2.0, NAN]) + make_revised_bar("A"),
    )
    data_dir = write_input_file(
        tmp_path, "daily_bars", make_daily_bars("B", [5.0], 10, adj_close=[None])
    )
    complete_bars = columns(
        quality.drop_incomplete_daily_bars(spark, data_dir), "ticker", "bar_date"
    )
    assert (complete_bars["row_id"], complete_bars["close_price"]) == (
        [9_000, 1, 10],
        [999, 2, 5],
    )
    assert columns(quality.clean_daily_bars(spark, data_dir), "ticker", "bar_date")[
        "close_price"
    ] == [999, 2, 2, 5]


def test_price_features(spark, tmp_path):
    bars = messages(
        [100.0, None, 110, 110, 99],
        open_price=[80.0, 1, 102, 113, None],
        high_price=[120.0, 1, 110, 120, 100],
        low_price=[70.0, 1, 110, 100, None],
    )
    actual = columns(
        features.price_features(
            spark, write_input_file(tmp_path, "intraday_bars", bars)
        ),
        "ts",
    )
    assert actual["return_1d"] == approx([None, 0.1, 0, -0.1])
    assert actual["hl_spread"] == approx([0.5, 0, 2 / 11, None])
    assert actual["oc_spread"] == approx([0.25, 8 / 102, -3 / 113, None])
    assert actual["price_position"] == approx([0.6, None, 0.5, None])
    assert (actual["gap_up"], actual["gap_down"], actual["return_5d"]) == (
        [0, 0, 1, 0],
        [0] * 4,
        [None] * 4,
    )


def test_volatility_features(spark, tmp_path):
    # Returns alternate between +100% and -50%, so each deviates from the mean by 0.75.
    bars = messages(
        [10.0, 20.0] * 10 + [10.0],
        high_price=[21.0] * 20 + [None],
        low_price=[15.0] * 21,
    )
    actual = columns(
        features.volatility_features(
            spark, write_input_file(tmp_path, "intraday_bars", bars)
        ),
        "ts",
    )
    volatility = 0.75 * math.sqrt(20 / 19)
    assert actual["volatility_20d"] == approx([None] * 20 + [volatility])
    assert (actual["bb_lower"][-1], actual["bb_upper"][-1]) == approx(
        (15 - 2 * volatility, 15 + 2 * volatility)
    )
    assert actual["bb_position"][-1] == approx(0.5 - 5 / (4 * volatility))
    assert actual["tr"] == [None, *[11, 6] * 9, 11, None] and actual["atr"] == approx(
        [None] * 14 + [8.5] * 6 + [None]
    )


def test_volume_features(spark, tmp_path):
    bars = messages([5.0, 6, 6, 7, 8, 9], volume=[100, 200, 50, None, 0, 30])
    actual = columns(
        features.volume_features(
            spark, write_input_file(tmp_path, "intraday_bars", bars)
        ),
        "ts",
    )
    assert actual["vol_1d"] == approx(
        [None, math.log(2), math.log(0.25), None, None, None]
    )
    assert (
        actual["vol_5d"] == approx([None] * 5 + [math.log(0.3)])
        and actual["vol_std_5d"] == [None] * 6
    )
    assert actual["obv"] == [-100, 100, 50, None, 50, 80]


@pytest.fixture(scope="module")
def steady_rise(tmp_path_factory):
    """Write 256 bars with constant volume and a close rising by 1 from 100. Bar 253 has a null high."""
    data_dir = tmp_path_factory.mktemp("rise")
    closes = [100.0 + index for index in range(256)]
    overrides = {
        "high_price": [None if close == 353 else close + 1 for close in closes],
        "volume": [100] * 256,
    }
    overrides |= {"low_price": [close - 1 for close in closes], "open_price": closes}
    write_input_file(
        data_dir,
        "daily_bars",
        make_daily_bars("A", closes, **overrides) + make_revised_bar("A"),
    )
    write_input_file(
        data_dir,
        "ticker_lists",
        [
            dict(entry_id=i, list_name="core", ticker=t)
            for i, t in enumerate(["A", "A", None])
        ],
    )
    return write_input_file(data_dir, "intraday_bars", messages(closes, **overrides))


@pytest.mark.parametrize(
    ("job", "size"),
    [(features.intraday_feature_matrix, 4), (features.technical_indicators, 256)],
)
def test_indicators_on_linear_uptrend(spark, steady_rise, job, size):
    result_df = job(spark, steady_rise)
    actual = columns(result_df, result_df.columns[1])
    assert len(actual["ticker"]) == size and actual["ma_5"][-4:] == approx(
        [350, 351, 352, 353]
    )
    # An EMA with span n lags a linear trend by (n - 1) / 2.
    assert actual["macd"][-4:] == approx([12.5 - 5.5] * 4) and actual["ma_200"][
        -1
    ] == approx(255.5)
    assert actual["tr"][-4:] == [2, 3, 2, 2] and actual["price_position"][
        -4:
    ] == approx([0.5, 1 / 3, 0.5, 0.5])
    assert (
        actual["obv"][-1],
        actual["vol_std_252d"][-1],
        actual["ma_5_10_cross"][-1],
    ) == (25_400, 0, 1)


def test_basic_features_and_scaling_on_linear_uptrend(spark, steady_rise):
    unscaled = columns(features.basic_feature_matrix(spark, steady_rise), "bar_date")
    assert (unscaled["bar_date"], unscaled["label"]) == (
        [day(252), day(253), day(254)],
        [1, 1, 1],
    )
    assert unscaled["high_price"] == [353, 355, 355] and unscaled["ma_20"] == approx(
        [342.5, 343.5, 344.5]
    )
    scaled = columns(datasets.pooled_training_set(spark, steady_rise), "bar_date")
    assert (scaled["high_price"], scaled["ma_20"], scaled["volume"]) == (
        [0, 1, 1],
        approx([0, 0.5, 1]),
        [0, 0, 0],
    )


def test_daily_labels_returns_one_row_per_bar(spark, tmp_path):
    data_dir = write_input_file(
        tmp_path,
        "daily_bars",
        make_daily_bars("A", [100.0, None, 102, 102, 0, 51]) + make_revised_bar("A"),
    )
    actual = columns(features.daily_labels(spark, data_dir), "bar_date")
    assert actual["future_return"] == approx([0.02, None, 0, -0.5, None, None])
    assert (actual["label_binary"], actual["label_threshold"]) == (
        [1, None, 0, 0, None, 0],
        [1, None, 0, -1, None, 0],
    )


def test_chart_moving_average_is_null_for_missing_price(spark, tmp_path):
    bars = make_daily_bars(
        "A", [7.0] * 22, adj_close=[*range(21), NAN]
    ) + make_revised_bar("A")
    actual = columns(
        features.price_chart_series(
            spark, write_input_file(tmp_path, "daily_bars", bars)
        ),
        "bar_date",
    )
    assert actual["close_price"] == [7] * 22 and actual["ma_20"] == approx(
        [None] * 19 + [9.5, 10.5, None]
    )


def test_rolling_origin_breaks_date_ties_by_id(spark, tmp_path):
    samples = [
        dict(sample_id=i, ticker="A", bar_date=day(d))
        for i, d in {5: 0, 2: 1, 1: 1, 4: 2, 3: 2}.items()
    ]
    data_dir = write_input_file(
        tmp_path,
        "training_rows",
        [*samples, dict(sample_id=9, ticker="B", bar_date=day(0))],
    )
    actual = rows(
        datasets.split_rolling_origin(spark, data_dir).select(
            "fold", "split", "sample_id"
        )
    )
    folds = {1: (2, [1, 5]), 2: (3, [1, 2, 5]), 3: (4, [1, 2, 3, 5])}
    expected = [
        [(k, "test", test_id), *((k, "train", i) for i in train_ids)]
        for k, (test_id, train_ids) in folds.items()
    ]
    assert actual == sum(expected, [])


@pytest.fixture(scope="module")
def two_trades(tmp_path_factory):
    """Write two tickers with identical prices, on which a model gains 8% close to close and then loses 2%."""
    data_dir = tmp_path_factory.mktemp("trades")
    for first_id, ticker in ((0, "B"), (100, "A")):
        write_input_file(
            data_dir,
            "daily_bars",
            make_daily_bars(ticker, [100.0, 104, 108, 100, 99, 98, 98], first_id),
        )
        write_input_file(
            data_dir,
            "signal_feed",
            make_predictions("m", ticker, [1, None, 0, 1, 1, 0, -1], first_id),
        )
    write_input_file(data_dir, "daily_bars", make_revised_bar("A"))
    write_input_file(data_dir, "signal_feed", make_predictions("m", "A", [0], 9_000))
    sectors = [
        dict(entry_id=i, list_name="core", ticker="A", sector=s)
        for i, s in enumerate([None, "Energy", "Oil"])
    ]
    return write_input_file(data_dir, "ticker_lists", sectors)


def test_markers_include_only_signal_changes(spark, two_trades):
    actual = columns(
        backtests.signal_markers(spark, two_trades).filter("ticker = 'A'"), "bar_date"
    )
    assert (actual["signal"], actual["close_price"]) == (
        [1, -1, 1, -1],
        [100, 108, 100, 98],
    )


def test_position_sizes(spark, tmp_path):
    data_dir = write_input_file(
        tmp_path,
        "daily_bars",
        make_daily_bars("A", [10.0, 20, None, 40, 20, 50]) + make_revised_bar("A"),
    )
    actual = columns(backtests.position_sizes(spark, data_dir), "bar_date")
    volatility = stdev([1, 1, -0.5])
    assert actual["volatility"] == approx([0.02, 0.02, 0.02, 0, volatility])
    assert actual["shares_volatility"] == approx([1_000, 500, 250, 0, 4 / volatility])
    assert (actual["shares_fixed"], actual["shares_kelly"]) == (
        [20, 10, 5, 10, 4],
        [250, 125, 62.5, 125, 50],
    )


def test_slippage_worsens_entry_and_exit_fills(spark, two_trades):
    def compute_final_value(slippage):
        def compute_growth_factor(close, buy_price, sell_price):
            return 1 + 0.02 / close * (
                sell_price * (1 - slippage) * 0.999 - buy_price * (1 + slippage) * 1.001
            )

        return (
            10_000
            * compute_growth_factor(100, 104, 100)
            * compute_growth_factor(100, 99, 98)
        )

    actual = columns(
        backtests.slippage_sensitivity(spark, two_trades).filter("ticker = 'A'"),
        "slippage_bps",
    )
    assert actual["final_value"] == approx(
        [compute_final_value(bps / 10_000) for bps in (0, 5, 10, 25)], abs=1e-8
    )
    assert actual["total_trades"] == actual["losing_trades"] == [2] * 4


def test_kelly_stake_is_capped(spark, two_trades):
    [row] = backtests.kelly_stakes(spark, two_trades).filter("ticker = 'A'").collect()
    assert row[2:] == approx((2, 0.5, 0.08, 0.02, min(0.5 - 0.5 * 0.02 / 0.08, 0.25)))


def test_sector_allocation_uses_first_non_null_sector(spark, two_trades):
    result_df = backtests.sector_allocation(spark, two_trades)
    assert rows(result_df) == [
        ("m", day(0), "Energy", 1, 4, 0.5),
        ("m", day(0), "unknown", 1, 4, 0.5),
    ]


def test_portfolio_fills_run_equity_across_all_dates(spark, tmp_path):
    # A buys two shares for 200.2 and each gains 5. B starts later, ends later and never trades.
    write_input_file(
        tmp_path,
        "daily_bars",
        make_daily_bars("A", [100.0, 100, 105])
        + make_daily_bars("B", [None, None, 7.0, 8, 9], 10),
    )
    data_dir = write_input_file(
        tmp_path,
        "signal_feed",
        make_predictions("m", "A", [1]) + make_predictions("m", "B", [0], 10),
    )
    actual = columns(
        backtests.model_portfolio_risk(spark, data_dir, [10, 50]), "tail_percent"
    )
    loss = -0.2 / 20_000
    assert (actual["runs"], actual["n_days"], actual["final_value"]) == (
        [2, 2],
        [5, 5],
        approx([20_009.8] * 2),
    )
    assert actual["total_return"] == approx([9.8 / 20_000] * 2) and actual[
        "max_drawdown"
    ] == approx([loss] * 2)
    assert actual["volatility"] == approx(
        [stdev([0, loss, 10 / 19_999.8, 0, 0]) * math.sqrt(252)] * 2
    )
    assert (actual["var_return"], actual["cvar_return"]) == (
        approx([0.6 * loss, 0]),
        approx([loss, loss / 4]),
    )


def test_value_at_risk_with_custom_tail_percent(spark, tmp_path):
    data_dir = write_input_file(
        tmp_path, "strategy_returns", returns([-0.4, -0.1, None, -0.1, 0.2, 0.3])
    )
    [row] = risk.value_at_risk(spark, data_dir, tail_percent=25).collect()
    assert row.asDict() == approx(
        {"series_id": 1, "n_days": 5, "var_25": -0.1, "cvar_25": -0.2, "tail_days": 3}
    )


def test_monthly_return_matrix(spark, tmp_path):
    dates = [
        dt.date(2019, 11, 1),
        dt.date(2019, 11, 30),
        dt.date(2020, 1, 15),
        dt.date(2020, 3, 1),
    ]
    result_df = risk.monthly_return_matrix(
        spark,
        write_input_file(
            tmp_path, "strategy_returns", returns([0.5, 0.5, -1, NAN], dates)
        ),
    )
    assert rows(result_df) == [
        (1, 2019, *[None] * 10, 1.25, 0),
        (1, 2020, -1, *[None] * 11),
    ]


def test_rolling_sharpe(spark, tmp_path):
    data_dir = write_input_file(
        tmp_path, "strategy_returns", returns([0.03, None] + [0.01] * 252)
    )
    # When one value exceeds n - 1 equal values by d, the standard deviation is d / sqrt(n).
    expected = [None] * 251 + [(0.01 + 0.02 / 252) / 0.02 * 252, None]
    assert columns(risk.rolling_sharpe(spark, data_dir), "ret_date")[
        "rolling_sharpe"
    ] == approx(expected)


def test_factor_correlations(spark, tmp_path):
    factors = {
        "market": [0.3, 0.2, 0.1, 0.9],
        "volatility": [0.5] * 4,
        "gold": [0.1, 0.3, 0.2, None],
    }
    records = [
        dict(factor=name, ret_date=day(i), ret=ret)
        for name, values in factors.items()
        for i, ret in enumerate(values)
    ]
    write_input_file(tmp_path, "factor_returns", records)
    result_df = risk.factor_correlations(
        spark,
        write_input_file(tmp_path, "strategy_returns", returns([0.1, 0.2, 0.3, NAN])),
    )
    assert {
        (row.name_a, row.name_b): (row.n_days, row.correlation)
        for row in result_df.collect()
    } == {
        ("strategy", "market"): (3, approx(-1)),
        ("strategy", "volatility"): (3, None),
        ("strategy", "gold"): (3, approx(0.5)),
        ("market", "volatility"): (4, None),
        ("market", "gold"): (3, approx(-0.5)),
        ("volatility", "gold"): (3, None),
    }


def test_histogram_includes_max_return_in_last_bin(spark, tmp_path):
    data_dir = write_input_file(
        tmp_path, "strategy_returns", returns([-0.5, 0.5, 0.5, None, 0.0])
    )
    actual = columns(risk.return_histogram(spark, data_dir), "bin_no")
    assert actual["n_days"] == [1, *[0] * 24, 1, *[0] * 23, 2] and actual["density"][
        -1
    ] == approx(25)


def test_max_drawdown_breaks_ties_by_earliest_trough(spark, tmp_path):
    equity_rows = [
        dict(account_id=1, mark_date=day(i), equity=e)
        for i, e in enumerate([0.0, 100, None, 50, 200, 100])
    ]
    result_df = risk.equity_max_drawdown(
        spark,
        write_input_file(tmp_path, "account_equity", equity_rows + equity_rows[:2]),
    )
    assert rows(result_df) == [(1, 5, -0.5, day(3), 100)]

import math

import numpy as np
import pandas as pd
import pytest

from tests.support import day
from tickloom.functions.arrow import create_local_df
from tickloom.operators import risk


def make_returns_df(spark, *series):
    rows = [
        (series_id, day(index), value)
        for series_id, values in enumerate(series)
        for index, value in enumerate(values)
    ]
    return create_local_df(spark, rows, "id int, ret_date date, ret double")


def test_risk_metrics_match_numpy_and_pandas(spark):
    returns = pd.Series(np.random.default_rng(3).standard_t(4, 300) / 100)
    metrics = ["var_5", "skewness", "kurtosis", "sharpe", "omega"]
    settings = {"risk_free_rate": 0.05, "tail_share": 0.01, "omega_threshold": 0.001}
    (row,) = risk.statistics(
        make_returns_df(spark, returns), ["id"], metrics, **settings
    ).collect()
    sharpe = (returns.mean() - 0.05 / 252) / returns.std() * math.sqrt(252)
    omega = (returns - 0.001).clip(lower=0).sum() / (0.001 - returns).clip(
        lower=0
    ).sum()
    assert row[1:] == pytest.approx(
        (np.quantile(returns, 0.01), returns.skew(), returns.kurt(), sharpe, omega)
    )


def test_flat_and_loss_free_series_have_defined_ratios(spark):
    metrics = ["sharpe", "sharpe_strict", "sortino", "calmar", "omega", "cvar_5"]
    rows = risk.statistics(
        make_returns_df(spark, [0.0] * 100, [0.001] * 252, [-0.5]), ["id"], metrics
    ).collect()
    assert sorted(rows) == [
        (0, 0, 0, 0, 0, 1, 0),
        (1, 0, 0, math.inf, math.inf, math.inf, 0.001),
        (2, None, 0, None, 0, 0, -0.5),
    ]


def test_empty_benchmark_yields_zero_beta_and_unit_growth(spark):
    returns = make_returns_df(spark, [0.1, 0.2])
    benchmark = make_returns_df(spark).drop("id")
    metrics = ["matched_days", "beta", "alpha", "information_ratio"]
    assert risk.statistics(returns, ["id"], metrics, benchmark).collect() == [
        (0, 0, 0, None, None)
    ]
    assert [
        row.benchmark_growth
        for row in risk.with_benchmark_growth(returns, ["id"], benchmark).collect()
    ] == [1, 1]
    with pytest.raises(ValueError, match="Unknown statistics"):
        risk.statistics(returns, ["id"], ["beta"])


def test_drawdown_episodes_span_peak_to_recovery(spark):
    episodes = risk.drawdown_episodes(
        make_returns_df(spark, [0.1, -0.2, 0.0, 0.25, 0.1, -0.5, 0.1]), ["id"]
    )
    rows = (
        episodes.orderBy("place")
        .select("start_date", "trough_date", "recovery_date", "days", "depth")
        .collect()
    )
    assert rows == [
        (day(5), day(5), None, 2, pytest.approx(-0.5)),
        (day(1), day(1), day(3), 2, pytest.approx(-0.2)),
    ]

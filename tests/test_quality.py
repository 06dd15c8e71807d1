import numpy as np
import pytest

from tests.support import run_sql_spec
from tickloom.plans import quality, risk
from tickloom.sources.results import load_result


@pytest.fixture(params=["odd_dir", "larger_sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def is_within_rank_error(values, estimate, quantile, relative_error):
    """Return whether the estimate occurs in the values within the allowed rank error of the quantile."""
    min_rank = (values < estimate).sum() + 1
    max_rank = (values <= estimate).sum()
    tolerance = relative_error * len(values) + 1
    return (
        min_rank <= max_rank
        and min_rank - tolerance <= quantile * len(values) <= max_rank + tolerance
    )


def test_approx_outlier_fences_are_within_tolerance_with_exact_counts(spark, data_dir):
    groups = (
        run_sql_spec(data_dir, "intraday_values")
        .to_pandas()
        .groupby(["ticker", "column_name"])
        .x
    )
    rows = quality.approx_outlier_fences(spark, data_dir).collect()
    assert len(rows) == groups.ngroups
    for row in rows:
        values = groups.get_group((row.ticker, row.column_name)).to_numpy()
        assert is_within_rank_error(
            values, row.q1, 0.25, 0.01
        ) and is_within_rank_error(values, row.q3, 0.75, 0.01)
        assert row.upper_fence == row.q3 + 1.5 * (row.q3 - row.q1)
        is_outlier = (values < row.lower_fence) | (values > row.upper_fence)
        assert (row.n_values, row.outliers) == (len(values), is_outlier.sum())


def test_approx_var_is_within_tolerance_with_exact_tail_metrics(spark, data_dir):
    bars = (
        run_sql_spec(data_dir, "first_intraday_rows")
        .to_pandas()
        .query("open_price > 0 and close_price > 0")
    )
    groups = ((bars.close_price - bars.open_price) / bars.open_price).groupby(
        bars.ticker
    )
    rows = risk.approx_intraday_var(spark, data_dir).collect()
    assert len(rows) == groups.ngroups
    for row in rows:
        returns = groups.get_group(row.ticker).to_numpy()
        tail = returns[returns <= row.var_5]
        assert is_within_rank_error(returns, row.var_5, 0.05, 0.001)
        assert (row.n_bars, row.worst_return, row.tail_bars) == (
            len(returns),
            returns.min(),
            len(tail),
        )
        assert row.cvar_5 == pytest.approx(tail.mean())


def test_approx_feed_coverage_is_within_tolerance(spark, data_dir):
    messages = run_sql_spec(data_dir, "intraday_rows").to_pandas()
    months = messages.groupby(messages.ts.dt.strftime("%Y-%m-01"))
    rows = quality.approx_feed_coverage(spark, data_dir).toArrow().to_pandas()
    assert len(rows) == months.ngroups
    for row in rows.itertuples():
        month = months.get_group(str(row.month_start))
        assert (row.total_rows, row.incomplete_rows) == (
            len(month),
            month.isna().any(axis=1).sum(),
        )
        assert (row.first_ts, row.last_ts) == (month.ts.min(), month.ts.max())
        exact_counts = [month.ticker.nunique(), month.groupby(["ticker", "ts"]).ngroups]
        np.testing.assert_allclose(
            [row.approx_tickers, row.approx_bars], exact_counts, rtol=0.05
        )


def test_violating_rows_and_column_types_are_written(spark, odd_dir, tmp_path):
    counts = quality.validate_ohlcv(spark, odd_dir, str(tmp_path)).toArrow().to_pandas()
    violations = [
        row.broken_rules.split(",")
        for row in load_result(spark, str(tmp_path), "violations").collect()
    ]
    assert len(violations) == counts.bad_rows.sum() > 0
    assert (
        sum("negative_volume" in failed_rules for failed_rules in violations)
        == counts.negative_volume.sum()
        > 0
    )

    quality.quality_summary(spark, odd_dir, str(tmp_path))
    assert (
        dict(load_result(spark, str(tmp_path), "column_types.csv").collect())["volume"]
        == "bigint"
    )

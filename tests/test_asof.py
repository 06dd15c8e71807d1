"""Tests for the as-of (point-in-time) join, using pandas as the reference."""

import datetime as dt

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tests.support import (
    assert_tables_equal,
    write_input_file,
    minute_timestamp,
    size_limits,
    run_sql_spec,
)
from tickloom.functions.arrow import create_local_df
from tickloom.operators import asof
from tickloom.plans.loading import load_market_indicators
from tickloom.plans.point_in_time import join_market_indicators
from tickloom.sources.csv_files import INDICATOR_FILES


def as_arrow(pdf, reference):
    return pa.Table.from_pandas(pdf[reference.column_names], preserve_index=False).cast(
        reference.schema
    )


@pytest.mark.parametrize(
    "by, minutes, strict",
    [(["ticker"], 9, False), (["ticker"], None, True), ([], 0, False)],
)
def test_asof_join_matches_pandas_when_skewed_key_is_split(
    spark, monkeypatch, by, minutes, strict
):
    rng = np.random.default_rng(0)
    tolerance = None if minutes is None else dt.timedelta(minutes=minutes)

    def make_skewed_rows(size):
        tickers = rng.choice(["HOT", "A", "B"], size, p=[0.9, 0.07, 0.03]).tolist()
        return [
            (ticker, minute_timestamp(int(rng.integers(3_000))), float(n))
            for n, ticker in enumerate(tickers)
        ]

    left_df = create_local_df(
        spark, make_skewed_rows(4_000) * 2, "ticker string, ts timestamp_ntz, id double"
    )
    quotes = create_local_df(
        spark, make_skewed_rows(900), "ticker string, ts timestamp_ntz, bid double"
    )
    quotes = quotes.selectExpr(
        "*", "IF(bid % 150 = 0, bid, NULL) AS ask", "-bid AS newest_first"
    )
    segmented, cut_series = [], asof.cut_series
    monkeypatch.setattr(
        asof,
        "cut_series",
        lambda *args: segmented.append(cut_series(*args)) or segmented[-1],
    )
    with size_limits(spark, segmentRows=160, broadcastRows=1):
        joined = asof.asof_join(
            left_df, quotes, "ts", ["bid", "ask"], by, tolerance, strict, "newest_first"
        ).toArrow()
    assert (
        segmented[0]
        .rows.groupBy(segmented[0].segment_keys)
        .count()
        .toArrow()["count"]
        .to_numpy()
        .max()
        < 500
    )

    expected, quotes_pdf = (
        df.toArrow().to_pandas().sort_values("ts", kind="stable")
        for df in (left_df, quotes)
    )
    for name in ("bid", "ask"):
        right_pdf = (
            quotes_pdf[[*by, "ts", name]]
            .dropna()
            .sort_values(["ts", name])
            .assign(**{f"{name}_ts": lambda pdf: pdf.ts})
        )
        options = {
            "by": by or None,
            "tolerance": tolerance,
            "allow_exact_matches": not strict,
        }
        expected = pd.merge_asof(expected, right_pdf, on="ts", **options)
    assert_tables_equal(
        joined.drop_columns("id"),
        as_arrow(expected, joined).drop_columns("id"),
        tolerance=0,
    )


def test_rows_with_null_key_or_timestamp_are_kept_unmatched(spark):
    join_keys = [("A", minute_timestamp(5)), (None, minute_timestamp(5)), ("A", None)]
    df = create_local_df(spark, join_keys, "ticker string, ts timestamp_ntz")
    joined = asof.asof_join(
        df, df.selectExpr("*", "1 AS bid"), "ts", ["bid"], ["ticker"]
    )
    assert {row[:2]: row.bid for row in joined.collect()} == dict(
        zip(join_keys, [1, None, None])
    )
    with pytest.raises(ValueError, match="already have bid, bid_ts"):
        asof.asof_join(joined, joined, "ts", ["bid"])


def test_indicator_is_valid_from_next_day_until_stale(spark, tmp_path, caplog):
    # Synthetic file: the first date appears three times and the second has no value.
    content = "DATE,DGS2\n2021-03-14,.\n3/14/2021,1.5\n2021-03-14,0.5\n2021-03-16,N/A\n2021-03-19,2.5\n"
    write_input_file(
        tmp_path, "indicator_files", [{"file_name": "DGS2.csv", "content": content}]
    )
    timestamps = [
        minute_timestamp(24 * 60 * days + offset)
        for days in (1, 5, 6)
        for offset in (-0.001, 0)
    ]
    data_dir = write_input_file(
        tmp_path,
        "intraday_bars",
        [dict(msg_id=n, ticker="A", ts=ts) for n, ts in enumerate(timestamps)],
    )
    rows = join_market_indicators(spark, data_dir).orderBy("ts").collect()
    assert [row.dgs2 for row in rows] == [None, 1.5, 1.5, None, None, 2.5] and {
        row.vix_pc for row in rows
    } == {None}
    assert rows[2].dgs2_date == dt.date(2021, 3, 14) and "vixpc.csv" in caplog.text
    assert [
        row.dgs2
        for row in join_market_indicators(spark, data_dir, 5).orderBy("ts").collect()
    ][3:5] == [1.5, 1.5]


def test_indicator_join_matches_pandas_for_all_bars(spark, larger_sample_dir):
    joined = join_market_indicators(spark, larger_sample_dir).toArrow()
    indicators = (
        load_market_indicators(spark, larger_sample_dir)
        .toArrow()
        .to_pandas()
        .dropna()
        .sort_values("line_no")
    )
    expected = (
        run_sql_spec(larger_sample_dir, "first_intraday_rows")
        .to_pandas()
        .sort_values("ts")
    )
    expected["day"], indicators["day"] = (
        expected.ts.dt.normalize(),
        indicators.obs_date.astype(expected.ts.dtype),
    )
    for name in INDICATOR_FILES.values():
        right_pdf = (
            indicators[indicators.series == name]
            .drop_duplicates("day")
            .sort_values("day")
        )
        right_pdf = right_pdf[["day", "obs_value", "obs_date"]].set_axis(
            ["day", name, f"{name}_date"], axis=1
        )
        expected = pd.merge_asof(
            expected,
            right_pdf,
            on="day",
            tolerance=dt.timedelta(4),
            allow_exact_matches=False,
        )
    assert joined["dgs2"].null_count < len(joined) / 2
    assert_tables_equal(joined, as_arrow(expected, joined), tolerance=0)

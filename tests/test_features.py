import re

import pytest

from tests.support import as_table, make_daily_bars, intraday_rows, write_input_file
from tickloom.operators.bars import normalize_bar_columns, has_trading_data
from tickloom.operators.features import FeatureSet, daily_features
from tickloom.plans import features

SHORT_PERIODS = {
    "ma_periods": (2,),
    "volume_periods": (2,),
    "return_periods": (1,),
    "volatility_periods": (3,),
}


def test_default_feature_set_has_54_distinct_features():
    assert len(set(FeatureSet().names)) == len(FeatureSet().names) == 54


def test_periods_interactions_and_fill_method_are_configurable(spark):
    closes = [10.0 + index * index % 7 for index in range(30)]
    closes[27] = None
    bars = spark.createDataFrame(
        as_table("daily_bars", make_daily_bars("A", closes, high_price=[20.0] * 30))
    )
    pairs = [("ma_2", "ma_2"), ("ma_2", "absent")]
    for method, fill_value in {
        "forward_fill": closes[26],
        "backward_fill": closes[28],
    }.items():
        feature_set = FeatureSet(
            **SHORT_PERIODS, interaction_pairs=pairs, fill_method=method
        )
        assert list(feature_set.interactions) == ["ma_2_ma_2_interaction"]
        extended_bars = bars.unionByName(
            bars.selectExpr("* EXCEPT (bar_date)", "date_sub(bar_date, 30) AS bar_date")
        )
        row = (
            daily_features(extended_bars, feature_set).orderBy("bar_date").collect()[-3]
        )
        assert row.ma_2 == pytest.approx((closes[26] + fill_value) / 2)
        assert row.ma_2_ma_2_interaction == pytest.approx(row.ma_2**2)


def test_daily_windows_share_one_shuffle_after_deduplication(spark, sample_dir, capsys):
    features.feature_matrix(spark, sample_dir).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 2 and "Python" not in plan


def test_scan_prunes_unused_columns(spark, sample_dir, capsys):
    features.moving_averages(spark, sample_dir).explain("formatted")
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", capsys.readouterr().out)
    assert set(re.findall(r"(\w+):", read_schema)) == {
        "msg_id",
        "ticker",
        "ts",
        "close_price",
    }


def test_forward_labels_use_configured_lookahead(spark, tmp_path):
    closes = [100.0, 50.0, 100.5, 40.0, 103.0]
    write_input_file(tmp_path, "intraday_bars", intraday_rows("A", closes))
    rows = (
        features.forward_labels(spark, str(tmp_path), lookahead=2)
        .orderBy("ts")
        .collect()
    )
    assert [(row.label_binary, row.label_threshold) for row in rows] == [
        (1, 0),
        (0, -1),
        (1, 1),
        (0, 0),
        (0, 0),
    ]
    with pytest.raises(ValueError, match="Unknown labelling method"):
        features.forward_labels(spark, str(tmp_path), methods=["triple_barrier"])


def test_column_names_are_case_insensitive(spark):
    bars = spark.sql(
        "SELECT current_date() Date, 1 Open, 1 HIGH, 1 low, 1 Close_Price, 1 Volume"
    )
    expected = [
        "bar_date",
        "open_price",
        "high_price",
        "low_price",
        "close_price",
        "volume",
        "adj_close",
    ]
    assert normalize_bar_columns(bars).columns == expected
    assert has_trading_data(bars)
    assert not has_trading_data(bars.limit(0)) and not has_trading_data(
        bars.drop("low")
    )

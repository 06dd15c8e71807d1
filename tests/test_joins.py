from tests.support import assert_tables_equal, size_limits
from tickloom.functions.formulas import aggregate_by
from tickloom.operators.evaluation import label_predictions
from tickloom.operators.joins import join_summary
from tickloom.sources.workspace import materialize


def test_non_broadcast_summary_join_distributes_skewed_key_and_preserves_rows(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    skewed_df = session.range(60_000).selectExpr(
        "IF(id < 30000, -1, id DIV 2) AS key", "id"
    )
    summary = aggregate_by(skewed_df, ["key"], copies="count(1)")
    with size_limits(session, broadcastRows=100):
        joined = join_summary(skewed_df, summary, ["key"], "copies")
    assert_tables_equal(joined, skewed_df.join(summary, "key"))
    partition_counts = aggregate_by(
        joined.selectExpr("spark_partition_id() AS task"), ["task"], held="count(1)"
    ).collect()
    assert max(row.held for row in partition_counts) < 60_000 / 6


def test_labels_and_predictions_are_not_broadcast_even_when_small(spark, capsys):
    keys_df = spark.range(1_000).selectExpr(
        "'A' AS ticker", "date_from_unix_date(int(id)) AS bar_date"
    )
    predictions, labels = (
        materialize(keys_df.selectExpr("*", f"1 AS {name}"))
        for name in ("prediction", "label")
    )
    joined = label_predictions(predictions, labels)
    assert len(joined.collect()) == 1_000
    joined.explain()
    assert "Broadcast" not in capsys.readouterr().out

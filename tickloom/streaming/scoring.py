"""Streaming model inference on incoming feature rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.arrow import create_local_df
from tickloom.functions.formulas import (
    all_not_null,
    with_columns,
    concat_matching_names,
    number,
)
from tickloom.models.fitting import PREDICTION
from tickloom.models.pooled import score
from tickloom.models.recipes import ForestConfig, build_model_config
from tickloom.models.registry import load_models, save_models
from tickloom.operators.strategy import Strategy
from tickloom.plans.factor_models import factor_sets
from tickloom.sources.results import get_latest_version
from tickloom.sources.tables import stream_table
from tickloom.sources.workspace import resolve_output_folder
from tickloom.streaming.runner import Pace, run_writer

SCORE_SCHEMA = "sample_id bigint, ticker string, bar_date date, prediction int, probability double, may_enter boolean"


def stream_model_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
    model_dir: str | None = None,
    model_name: str = ForestConfig.name,
    prob_threshold: float = Strategy.prob_threshold,
) -> DataFrame:
    """Append a saved model's predictions to ``scores``, quarantining rows with null features in their own partition.

    The model is loaded from ``model_dir``. If omitted, the first run trains a model and later runs reuse it.
    """
    output_path = resolve_output_folder(spark, output_dir, "stream_model_scoring")
    if model_dir is None and get_latest_version(spark, f"{output_path}/models") is None:
        training_set, _ = factor_sets(spark, data_dir)
        if not training_set.size:
            return create_local_df(spark, [], SCORE_SCHEMA)
        save_models(
            spark,
            output_path,
            {model_name: training_set.fit([build_model_config(model_name)])[0]},
        )
    model = load_models(spark, model_dir or output_path, [model_name])[model_name]

    features_df = stream_table(spark, data_dir, "training_rows", pace.files_per_batch)
    id_columns = ["sample_id", "ticker", "bar_date"]
    has_all_features = all_not_null(model.features)
    scored_df = score(
        features_df.filter(has_all_features), {"probability": model}, in_batches=True
    ).selectExpr(
        *id_columns,
        f"{PREDICTION} AS prediction",
        "probability",
        f"probability >= {number(prob_threshold)} AS may_enter",
    )
    missing_features_expr = concat_matching_names(
        {name: f"{name} IS NULL" for name in model.features}
    )
    incomplete_df = features_df.filter(f"NOT {has_all_features}").selectExpr(
        *id_columns, f"{missing_features_expr} AS missing_features"
    )
    incomplete_df = with_columns(incomplete_df, status="'set_aside'")
    # Scored and incomplete rows share one file sink, so its metadata log commits them together and exactly once.
    output_df = with_columns(scored_df, status="'scored'").unionByName(
        incomplete_df, allowMissingColumns=True
    )
    writer = (
        output_df.writeStream.format("parquet")
        .partitionBy("status")
        .option("path", f"{output_path}/scores")
    )
    run_writer(writer, output_path, pace)
    return (
        spark.read.schema(output_df.schema)
        .parquet(f"{output_path}/scores")
        .filter("status = 'scored'")
        .select(*scored_df.columns)
    )

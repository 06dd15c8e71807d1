"""Evaluation metrics for predictions. Scored rows have a ``prediction`` and a ``label``, each 0 or 1."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.formulas import (
    with_columns,
    stable_stddev,
    safe_divide,
    aggregate_by,
)
from tickloom.operators.bars import with_price
from tickloom.operators.series import Series

QUALITY_METRICS = ("accuracy", "precision", "recall", "f1_score")
ACCURACY = "count_if(prediction = label) / count(1)"


def next_day_labels(bars: DataFrame) -> DataFrame:
    """Label deduplicated daily bars 1 if the next non-null price is higher, else 0. Omit each ticker's last bar."""
    series = Series(
        with_price(bars).filter("price IS NOT NULL"), ["ticker"], ["bar_date"]
    )
    return (
        series.add(label=f"int({series.lead('price')} > price)")
        .result("ticker", "bar_date", "label")
        .dropna()
    )


def label_predictions(predictions: DataFrame, labels: DataFrame) -> DataFrame:
    """Inner-join predictions to their labels, keeping only predictions of 0 or 1."""
    # Force a sort-merge join: labels compress to a few bits per row, so Spark would broadcast tens of millions of them.
    return predictions.filter("prediction IN (0, 1)").join(
        labels.hint("merge"), ["ticker", "bar_date"]
    )


def classification_metrics(
    scored_df: DataFrame, keys: Sequence[str], **extra_aggs: str
) -> DataFrame:
    """Compute confusion matrix counts, support-weighted ``QUALITY_METRICS``, class 1 precision and ``extra_aggs``."""
    confusion_cells = {"tp": (1, 1), "fp": (1, 0), "fn": (0, 1), "tn": (0, 0)}
    count_exprs = {
        name: f"count_if(prediction = {predicted} AND label = {actual})"
        for name, (predicted, actual) in confusion_cells.items()
    }

    def weighted_average(
        positive_ratio: tuple[str, str], negative_ratio: tuple[str, str]
    ) -> str:
        weighted_sum = f"(tp + fn) * {safe_divide(*positive_ratio, otherwise=0)} + (tn + fp) * {safe_divide(*negative_ratio, otherwise=0)}"
        return f"({weighted_sum}) / (tp + fp + fn + tn)"

    accuracy_expr = "(tp + tn) / (tp + fp + fn + tn)"
    return with_columns(
        aggregate_by(scored_df, keys, **count_exprs, **extra_aggs),
        accuracy=accuracy_expr,
        precision=weighted_average(("tp", "tp + fp"), ("tn", "tn + fn")),
        # Weighted recall equals accuracy, because each class's support cancels its denominator.
        recall=accuracy_expr,
        f1_score=weighted_average(
            ("2 * tp", "2 * tp + fp + fn"), ("2 * tn", "2 * tn + fp + fn")
        ),
        binary_precision=safe_divide("tp", "tp + fp", otherwise=0),
    )


def block_accuracies(
    scored_df: DataFrame, keys: Sequence[str], block_days: int
) -> DataFrame:
    """Compute ``accuracy`` for each consecutive block of ``block_days`` rows in a scored daily series."""
    series = Series(scored_df, keys, ["bar_date"])
    blocks = series.add(block=f"({series.position} - 1) DIV {block_days}").rows
    return aggregate_by(blocks, [*keys, "block"], accuracy=ACCURACY)


def summarize_accuracies(accuracies: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the count, unweighted mean, population standard deviation and range of block or fold accuracies."""
    return aggregate_by(
        accuracies,
        keys,
        blocks="count(1)",
        mean_accuracy="avg(accuracy)",
        std_accuracy=stable_stddev("accuracy", population=True),
        worst_accuracy="min(accuracy)",
        best_accuracy="max(accuracy)",
    )


def rank_top_n(df: DataFrame, order_by: Sequence[str], n: int) -> DataFrame:
    """Return the first ``n`` rows by the ``order_by`` expressions (ascending), prepending a 1-based rank as ``place``."""
    top_df = df.orderBy(*(F.expr(expr) for expr in order_by)).limit(n)
    return top_df.selectExpr(
        f"row_number() OVER (ORDER BY {', '.join(order_by)}) AS place", "*"
    )

"""Corpus sampling that meets target token shares by source, language and topic simultaneously.

Tokens are summed per cell, a combination of one value from each dimension. Iterative proportional fitting (raking)
scales the cells to each dimension's targets in turn until convergence. A cell's scale is its documents' sampling rate.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.arrow import create_local_df
from tickloom.functions.formulas import with_columns, number, aggregate_by
from tickloom.llm.corpus import documents, materialize, staged
from tickloom.llm.topics import assign_topics
from tickloom.session import get_size_limit
from tickloom.sources.workspace import create_scoped_folder, temporary_scope

log = logging.getLogger(__name__)

# Weights by value, as a mapping or a DataFrame with ``value`` and ``weight`` columns. None is the catch-all for nulls
# and unlisted values.
Weights = Mapping[str | None, float] | DataFrame
Targets = Mapping[str, Weights]

DIMENSIONS = ("source", "lang", "topic")
# Rake up to this many cells on the driver, saving several jobs per sweep. Distributed raking gives the same rates.
LOCAL_CELLS = 1_000_000
TOLERANCE, MAX_SWEEPS = 1e-9, 2_000
# Highly correlated dimensions converge slowly, so a small residual error does not indicate conflicting targets.
REPORTED_MISS = 1e-4
MISSED_TARGET_WARNING = (
    "The targets cannot all be met; one is missed by %.2f%% of the budget"
)


def build_doc_metadata(docs: DataFrame, num_topics: int = 8) -> DataFrame:
    """Return ``doc_id``, ``source`` and ``lang`` for each document, with derived ``topic`` and ``n_tokens`` columns.

    Tokens are counted as words, and ``assign_topics`` learns at most ``num_topics`` topics. Texts are never truncated.
    Null or empty text has zero tokens and a null topic.
    """
    doc_topics = assign_topics(
        docs, num_topics, *(F.col(name).cast("string") for name in ("source", "lang"))
    )
    return doc_topics.selectExpr(
        "doc_id",
        "source",
        "lang",
        "concat('topic_', topic) AS topic",
        "n_words AS n_tokens",
    )


def _nonnegative_token_count(column: str) -> Column:
    return F.greatest(F.col(column).cast("long"), F.lit(0))


def tempered_targets(
    rows: DataFrame,
    dimensions: Sequence[str] = DIMENSIONS,
    temperature: float = 2.0,
    tokens: str = "n_tokens",
) -> dict[str, DataFrame]:
    """Return targets that flatten the mix by weighting each value, including null, by ``tokens ** (1 / temperature)``."""
    weight = F.pow(F.sum(_nonnegative_token_count(tokens)), 1 / temperature).alias(
        "weight"
    )
    return {
        name: rows.groupBy(F.col(name).cast("string").alias("value")).agg(weight)
        for name in dimensions
    }


def conditional_tempered_targets(
    rows: DataFrame,
    child_col: str,
    parent_col: str,
    budget_share: float,
    temperature: float = 2.0,
    tokens: str = "n_tokens",
) -> DataFrame:
    """Return tempered targets for a dimension that depends on ``parent_col``, as learned topics depend on language.

    Tempering the two separately would give conflicting targets: a language with many topics would get more through
    its topics than its own target allows. Instead, each parent's budget is split among its child values, at rates that
    favour small values and never exceed 1. For independent dimensions, the shares match ``tempered_targets``.
    """
    keys = F.col(parent_col).alias("parent"), F.col(child_col).cast("string").alias(
        "value"
    )
    cells = materialize(
        rows.groupBy(*keys)
        .agg(F.sum(_nonnegative_token_count(tokens)).alias("size"))
        .filter("size > 0")
    )
    exponent = number(1 / temperature)
    budget = budget_share * (cells.agg(F.sum("size")).first()[0] or 0)
    parents = aggregate_by(
        cells, ["parent"], limit="sum(size)", weight=f"pow(sum(size), {exponent})"
    )
    tokens_per_weight = number(_tokens_per_weight(parents, budget))
    by_parent = "PARTITION BY parent"
    cells = with_columns(
        cells,
        goal=f"least(sum(size) OVER ({by_parent}), {tokens_per_weight} * pow(sum(size) OVER ({by_parent}), {exponent}))",
        favour=f"pow(sum(size) OVER (PARTITION BY value), {exponent} - 1)",
    )
    # Values with the highest ``favour`` saturate first. Evaluate every cutoff; the correct one maximizes the scale.
    saturated_tokens = (
        f"sum(size) OVER ({by_parent} ORDER BY favour DESC, value DESC) - size"
    )
    remaining_weight = f"sum(size * favour) OVER ({by_parent} ORDER BY favour, value)"
    cells = with_columns(
        cells, scale=f"(goal - ({saturated_tokens})) / {remaining_weight}"
    )
    cells = with_columns(
        cells, rate=f"least(1D, favour * max(scale) OVER ({by_parent}))"
    )
    return aggregate_by(cells, ["value"], weight="sum(size * rate)")


@staged
def mix(
    rows: DataFrame,
    targets: Targets,
    budget_share: float = 0.5,
    max_copies: float = 1.0,
    tokens: str = "n_tokens",
    seed: int = 0,
) -> DataFrame:
    """Return each document's ``doc_id``, dimensions, token count, calibrated ``rate`` and number of sampled ``copies``.

    In expectation, the sample holds ``budget_share`` of all tokens, distributed according to each dimension's targets.
    Rates are capped at ``max_copies``, so by default they are probabilities. A value with too few tokens is sampled in
    full and its shortfall is redistributed. If dimensions conflict, the first takes precedence and a warning is logged.

    Values without a target are not sampled. Null values map to None, and null or negative token counts to zero.
    Sampling is deterministic in ``doc_id`` and ``seed``. Rows with a null id are dropped, duplicate ids count as one
    document, other columns are ignored, and empty input gives empty output.
    """
    if not targets:
        raise ValueError("Targets need one dimension at least")
    if min(budget_share, max_copies) < 0:
        raise ValueError("The budget and the number of copies cannot be negative")
    docs = documents(rows.select("doc_id", *targets, tokens))
    docs = docs.select(
        F.struct("*").alias("row"), _nonnegative_token_count(tokens).alias("tokens")
    )
    for axis, (dimension, weights) in enumerate(targets.items()):
        docs = _place(docs, dimension, weights, axis)
    values = _axis_columns("value", len(targets))
    weights = _axis_columns("weight", len(targets))
    cells = materialize(
        docs.groupBy(*values, *weights).agg(F.sum("tokens").alias("available"))
    )
    num_cells, total_tokens = cells.agg(F.count("*"), F.sum("available")).first()
    calibrate = (
        _rake_in_memory
        if num_cells <= get_size_limit(rows.sparkSession, "localCells", LOCAL_CELLS)
        else _rake_distributed
    )
    rates = materialize(
        calibrate(
            cells, len(targets), budget_share * (total_tokens or 0), float(max_copies)
        )
    )

    uniform_draw = F.shiftrightunsigned(
        F.xxhash64("row.doc_id", F.lit(f"mix {seed}")), 11
    ) / float(1 << 53)
    copies = F.ceil(F.col("rate") - uniform_draw).alias("copies")
    return docs.join(rates, values).select("row.*", "rate", copies)


def _axis_columns(prefix: str, axes: int) -> list[str]:
    return [f"{prefix}_{axis}" for axis in range(axes)]


def _place(docs: DataFrame, dimension: str, weights: Weights, axis: int) -> DataFrame:
    """Add the id and weight of each row's dimension value as ``value_<axis>`` and ``weight_<axis>``. None has id 0."""
    if not isinstance(weights, DataFrame):
        weights = create_local_df(
            docs.sparkSession, weights.items(), "value string, weight double"
        )
    weight = F.coalesce(F.col("weight").cast("double"), F.lit(0.0))
    weights = weights.groupBy(F.col("value").cast("string").alias("value")).agg(
        F.sum(weight).alias("weight")
    )
    # Assign ids in value order, so the sort order of cells does not depend on partitioning.
    weights = materialize(
        weights.orderBy("value").withColumn(
            "number", F.monotonically_increasing_id() + 1
        )
    )
    min_weight, default_weight = weights.selectExpr(
        "min(weight)", "max(IF(value IS NULL, weight, NULL))"
    ).first()
    if (min_weight or 0) < 0:
        raise ValueError("Weights cannot be negative")
    axis_cols = {
        f"value_{axis}": F.coalesce("number", F.lit(0)),
        f"weight_{axis}": F.coalesce("weight", F.lit(default_weight or 0.0)),
    }
    joined = docs.join(
        weights, F.col("row")[dimension].cast("string") == F.col("value"), "left"
    )
    return joined.withColumns(axis_cols).drop(*weights.columns)


def _rake_in_memory(
    cells: DataFrame, axes: int, budget: float, max_rate: float
) -> DataFrame:
    """Run ``rake`` on the driver and return each cell's value ids and ``rate``."""
    value_cols = _axis_columns("value", axes)
    table = cells.toArrow().sort_by([(name, "ascending") for name in value_cols])
    value_ids, weights = [], []
    for value_col, weight_col in zip(value_cols, _axis_columns("weight", axes)):
        _, first_indices, dense_ids = np.unique(
            table[value_col].to_numpy(), return_index=True, return_inverse=True
        )
        value_ids.append(dense_ids)
        weights.append(table[weight_col].to_numpy()[first_indices])
    rates = rake(
        np.column_stack(value_ids),
        table["available"].to_numpy().astype(float),
        weights,
        budget,
        max_rate,
    )
    return cells.sparkSession.createDataFrame(
        table.select(value_cols).append_column("rate", pa.array(rates))
    )


def rake(
    cells: np.ndarray,
    available: np.ndarray,
    weights: Sequence[np.ndarray],
    budget: float,
    max_rate: float,
) -> np.ndarray:
    """Fit a sampling rate for each cell (a row of value ids) so that token marginals match every dimension's weights.

    Each rate is the product of one factor per dimension, capped at ``max_rate``.
    """
    scales = np.prod(
        [
            axis_weights[value_ids] > 0
            for value_ids, axis_weights in zip(cells.T, weights)
        ],
        axis=0,
        dtype=float,
    )
    targets, floors = [], []
    for value_ids, axis_weights in zip(cells.T, weights):
        limits = np.bincount(
            value_ids, max_rate * available * scales, len(axis_weights)
        )
        targets.append(_allocate_capped_budget(axis_weights, limits, budget))
        # A saturated value needs max_rate in every cell. Pin it there, since its factor would converge slowly.
        floors.append(
            max_rate * scales * ((targets[-1] >= limits) & (limits > 0))[value_ids]
        )
    scales *= budget / max(available.sum(), 1)
    for _ in range(MAX_SWEEPS):
        error = 0.0
        for value_ids, target, floor in zip(cells.T[::-1], targets[::-1], floors[::-1]):
            marginals = np.bincount(
                value_ids, np.minimum(scales, max_rate) * available, len(target)
            )
            error = np.abs(marginals - target).max(initial=error)
            factors = np.divide(
                target, marginals, out=np.ones(len(target)), where=marginals > 0
            )
            # Clip the scales, which could otherwise diverge under conflicting targets.
            scales = np.clip(scales * factors[value_ids], floor, max_rate / TOLERANCE)
        if error <= TOLERANCE * budget:
            break
    if error > REPORTED_MISS * budget:
        log.warning(MISSED_TARGET_WARNING, 100 * error / budget)
    return np.minimum(scales, max_rate)


def _allocate_capped_budget(
    weights: np.ndarray, limits: np.ndarray, budget: float
) -> np.ndarray:
    """Allocate a budget in proportion to the weights, redistributing any excess over each share's limit."""
    saturated = (limits == 0) | (weights == 0)
    while not saturated.all():
        shares = np.where(
            saturated,
            limits,
            weights * (budget - limits[saturated].sum()) / weights[~saturated].sum(),
        )
        if (shares <= limits).all():
            return shares
        saturated |= shares > limits
    return limits


def _rake_distributed(
    cells: DataFrame, axes: int, budget: float, max_rate: float
) -> DataFrame:
    """Return each cell's value ids and ``rate``, running each ``rake`` sweep as an aggregation and join per dimension."""
    spark = cells.sparkSession
    total_tokens = cells.agg(F.sum("available")).first()[0]
    eligible = F.expr(
        " AND ".join(
            f"{weight_col} > 0" for weight_col in _axis_columns("weight", axes)
        )
    ).cast("double")
    for axis in range(axes):
        by_value = cells.groupBy(
            f"value_{axis}", F.col(f"weight_{axis}").alias("weight")
        )
        limits = materialize(
            by_value.agg(F.sum(max_rate * F.col("available") * eligible).alias("limit"))
        )
        target = F.least("limit", F.col("weight") * _tokens_per_weight(limits, budget))
        floor = (
            max_rate
            * eligible
            * ((target >= F.col("limit")) & (F.col("limit") > 0)).cast("double")
        )
        cells = cells.join(limits, f"value_{axis}").withColumns(
            {f"goal_{axis}": target, f"floor_{axis}": floor}
        )
        cells = materialize(cells.drop("weight", "limit"))
    cells = cells.withColumn("scale", eligible * (budget / max(total_tokens, 1))).drop(
        *_axis_columns("weight", axes)
    )

    rate = F.least("scale", F.lit(max_rate))
    checkpoint_dir = create_scoped_folder(spark)
    for sweep in range(MAX_SWEEPS):
        error = 0.0
        with temporary_scope():
            for axis in reversed(range(axes)):
                by_value = cells.groupBy(
                    f"value_{axis}", F.col(f"goal_{axis}").alias("goal")
                )
                marginals = materialize(
                    by_value.agg(F.sum(rate * F.col("available")).alias("reached"))
                )
                error = max(
                    error, marginals.selectExpr("max(abs(reached - goal))").first()[0]
                )
                scale = F.expr(
                    f"greatest(scale * IF(reached > 0, goal / reached, 1), floor_{axis})"
                )
                scale = F.least(scale, F.lit(max_rate / TOLERANCE))
                cells = (
                    cells.join(marginals, f"value_{axis}")
                    .withColumn("scale", scale)
                    .drop("goal", "reached")
                )
            # Each sweep reads only the previous sweep's output, so alternate between two checkpoint paths.
            path = f"{checkpoint_dir}/cells-{sweep % 2}"
            cells.write.parquet(path, mode="overwrite")
            cells = spark.read.schema(cells.schema).parquet(path)
        if error <= TOLERANCE * budget:
            break
    if error > REPORTED_MISS * budget:
        log.warning(MISSED_TARGET_WARNING, 100 * error / budget)
    return cells.select(*_axis_columns("value", axes), rate.alias("rate"))


def _tokens_per_weight(limits: DataFrame, budget: float) -> float:
    """Return the tokens allocated per unit of ``weight`` after redistributing any excess over each ``limit``."""
    ratio = 0.0
    while True:
        saturated = F.col("weight") * ratio >= F.col("limit")
        allocated, weight = limits.agg(
            F.sum(F.when(saturated, F.col("limit"))),
            F.sum(F.when(~saturated, F.col("weight"))),
        ).first()
        if not weight or (next_ratio := (budget - (allocated or 0)) / weight) <= ratio:
            return ratio
        ratio = next_ratio

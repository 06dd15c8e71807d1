"""Data quality checks and profiling for bar tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tickloom.functions.arrow import create_local_df
from tickloom.functions.formulas import (
    with_columns,
    concat_matching_names,
    number,
    aggregate_by,
)
from tickloom.operators.bars import DAILY_VALUES, OHLCV
from tickloom.operators.joins import join_summary
from tickloom.operators.series import cut_series
from tickloom.sources.workspace import materialize

BAR_RULES = {
    "high_below_low": "high_price < low_price",
    "high_below_open": "high_price < open_price",
    "high_below_close": "high_price < close_price",
    "low_above_open": "low_price > open_price",
    "low_above_close": "low_price > close_price",
    "negative_volume": "volume < 0",
}
ANY_RULE_VIOLATED = " OR ".join(BAR_RULES.values())

COLUMN_KEYS = ["ticker", "column_name"]
LOWER_FENCE = "q1 - 1.5D * (q3 - q1)"
UPPER_FENCE = "q3 + 1.5D * (q3 - q1)"
# Absolute tolerance for floating-point error when comparing a value to an IQR fence.
FENCE_TOLERANCE = 1e-9


def find_rule_violations(bars: DataFrame) -> DataFrame:
    """Return the bars that violate any of ``BAR_RULES``, with the names of the violated rules."""
    return with_columns(
        bars.filter(ANY_RULE_VIOLATED), broken_rules=concat_matching_names(BAR_RULES)
    )


def count_violations(bars: DataFrame) -> DataFrame:
    """Count the bars that violate each of ``BAR_RULES``, per ticker."""
    count_exprs = {name: f"count_if({rule})" for name, rule in BAR_RULES.items()}
    counts = aggregate_by(
        bars,
        ["ticker"],
        total_rows="count(1)",
        **count_exprs,
        bad_rows=f"count_if({ANY_RULE_VIOLATED})",
    )
    return with_columns(counts, is_valid="bad_rows = 0")


def profile_daily_bars(bars: DataFrame) -> DataFrame:
    """Profile each ticker: row count, null counts, duplicate values and dates, and date range."""
    return aggregate_by(
        bars,
        ["ticker"],
        total_rows="count(1)",
        **{
            f"null_{name.removesuffix('_price')}": f"count_if({name} IS NULL)"
            for name in DAILY_VALUES
        },
        duplicate_rows=f"count(1) - count(DISTINCT struct({', '.join(DAILY_VALUES)}))",
        repeated_dates="count(1) - count(DISTINCT bar_date)",
        first_date="min(bar_date)",
        last_date="max(bar_date)",
        total_days="datediff(max(bar_date), min(bar_date))",
    )


def column_types(df: DataFrame) -> DataFrame:
    """Return the name and data type of each column."""
    return create_local_df(
        df.sparkSession, df.dtypes, "column_name string, data_type string"
    ).coalesce(1)


def _unpivot_values(bars: DataFrame, columns: Sequence[str]) -> DataFrame:
    pairs = ", ".join(f"'{name}', double({name})" for name in columns)
    return bars.selectExpr(
        "ticker", f"stack({len(columns)}, {pairs}) AS (column_name, value)"
    ).dropna(subset="value")


def _value_counts(bars: DataFrame, columns: Sequence[str]) -> DataFrame:
    return aggregate_by(
        _unpivot_values(bars, columns), [*COLUMN_KEYS, "value"], copies="count(1)"
    )


def _weighted_count_if(condition: str) -> str:
    return f"sum(IF({condition}, copies, 0))"


def exact_outliers(bars: DataFrame, columns: Sequence[str] = OHLCV) -> DataFrame:
    """Compute exact quartiles and counts of outliers, negatives and zeros, per ticker and column.

    Spark's exact percentile holds all values of a group in one task. This derives the quartiles from the cumulative
    count over the sorted distinct values instead, which spreads a skewed ticker across many tasks.
    """
    counts = materialize(_value_counts(bars, columns))
    ranked = cut_series(counts, COLUMN_KEYS, ["value"]).add_running_total(
        "through", "copies", total="n_values"
    )
    ranked = ranked.result(*COLUMN_KEYS, "value", "through", "n_values")

    def quartile_expr(quartile: int) -> str:
        rank = f"(n_values - 1) * {quartile} / 4"
        lower, upper = (
            f"min(IF(through > {round_fn}({rank}), value, NULL))"
            for round_fn in ("floor", "ceil")
        )
        return f"{lower} + ({upper} - {lower}) * max({rank} - floor({rank}))"

    quartiles = aggregate_by(
        ranked,
        COLUMN_KEYS,
        n_values="max(n_values)",
        q1=quartile_expr(1),
        q3=quartile_expr(3),
    )
    tolerance = number(FENCE_TOLERANCE)
    return aggregate_by(
        join_summary(counts, quartiles, COLUMN_KEYS, "n_values"),
        quartiles.columns,
        outliers=_weighted_count_if(
            f"value < {LOWER_FENCE} - {tolerance} OR value > {UPPER_FENCE} + {tolerance}"
        ),
        negative_values=_weighted_count_if("value < 0"),
        zero_values=_weighted_count_if("value = 0"),
    )


def approximate_fences(
    bars: DataFrame, columns: Sequence[str] = OHLCV, accuracy: int = 1000
) -> DataFrame:
    """Compute quartiles (relative rank error ``1/accuracy``), IQR fences and outlier counts, per ticker and column."""
    sketch_template = (
        f"percentile_approx(double({{0}}), array(0.25, 0.75), {accuracy}) AS quartiles"
    )
    sketches = aggregate_by(
        bars,
        ["ticker"],
        **{
            name: f"struct('{name}' column_name, count({name}) n_values, {sketch_template.format(name)})"
            for name in columns
        },
    )
    quartiles = sketches.selectExpr(
        "ticker", f"inline(array({', '.join(columns)}))"
    ).filter("n_values > 0")
    quartiles = quartiles.selectExpr(
        *COLUMN_KEYS, "n_values", "quartiles[0] AS q1", "quartiles[1] AS q3"
    )
    fences = with_columns(quartiles, lower_fence=LOWER_FENCE, upper_fence=UPPER_FENCE)
    joined_df = join_summary(
        _value_counts(bars, columns), fences, COLUMN_KEYS, "n_values"
    )
    return aggregate_by(
        joined_df,
        fences.columns,
        outliers=_weighted_count_if("value < lower_fence OR value > upper_fence"),
    )

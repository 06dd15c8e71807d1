"""Building blocks for Spark SQL expressions.

Expressions are SQL strings. A feature table has hundreds of terms, and a string needs one JVM call per column, whereas
``Column`` objects need several calls per term. Missing values are always null, never NaN.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INFINITY = "double('Infinity')"


def with_columns(rows: DataFrame, /, **exprs: str) -> DataFrame:
    """Add or replace columns using SQL expressions."""
    return (
        rows.withColumns({name: F.expr(expr) for name, expr in exprs.items()})
        if exprs
        else rows
    )


def aggregate_by(rows: DataFrame, keys: Sequence[str], /, **exprs: str) -> DataFrame:
    """Group by ``keys`` and compute one column per aggregate expression."""
    return rows.groupBy(*keys).agg(
        *(F.expr(f"{expr} AS `{name}`") for name, expr in exprs.items())
    )


def number(value: float | None) -> str:
    """Format a value as a double literal, since Spark parses a bare ``0.95`` as a decimal."""
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"


def finite_or_null(value: str) -> str:
    """Return the value, or null if it is NaN or infinite. Relies on Spark ordering NaN above infinity."""
    return f"IF(abs({value}) < {INFINITY}, {value}, NULL)"


def nullify_non_finite(rows: DataFrame) -> DataFrame:
    """Replace NaN and infinity with null in every floating-point column."""
    return with_columns(
        rows,
        **{
            name: finite_or_null(f"`{name}`")
            for name, dtype in rows.dtypes
            if dtype in ("double", "float")
        },
    )


def safe_divide(
    numerator: str, denominator: str, otherwise: float | None = None
) -> str:
    """Divide two expressions, yielding ``otherwise`` (null by default) for a zero denominator or a null operand."""
    quotient = f"try_divide({numerator}, {denominator})"
    return (
        quotient if otherwise is None else f"coalesce({quotient}, {number(otherwise)})"
    )


def flag(condition: str) -> str:
    """Build an indicator that is 1 when the condition is true and 0 when it is false or null."""
    return f"IF({condition}, 1, 0)"


def all_not_null(columns: Iterable[str]) -> str:
    """Build a predicate that is true when all the columns are non-null."""
    return "(" + " AND ".join(f"{name} IS NOT NULL" for name in columns) + ")"


def concat_matching_names(conditions: Mapping[str, str]) -> str:
    """Join the names of the true conditions with commas. Yields an empty string if none are true."""
    names = ", ".join(
        f"IF({condition}, '{name}', NULL)" for name, condition in conditions.items()
    )
    return f"concat_ws(',', {names})"


def bounded_mean(value: str) -> str:
    """Build a mean aggregate, clamped to the min and max of the values to guard against rounding error."""
    return f"greatest(min({value}), least(avg({value}), max({value})))"


def stable_stddev(value: str, population: bool = False) -> str:
    """Build a standard deviation aggregate that is exactly 0 for constant input, however partial results are merged."""
    function, min_count = ("stddev_pop", 1) if population else ("stddev_samp", 2)
    return f"CASE WHEN count({value}) >= {min_count} THEN IF(min({value}) = max({value}), 0D, {function}({value})) END"


def correlation(left: str, right: str) -> str:
    """Build a Pearson correlation aggregate over non-null pairs. Yields null if either side is constant over them."""
    left, right = (
        f"IF({right} IS NULL, NULL, {left})",
        f"IF({left} IS NULL, NULL, {right})",
    )
    return safe_divide(
        f"covar_samp({left}, {right})",
        f"{stable_stddev(left)} * {stable_stddev(right)}",
    )


def month_start(timestamp: str) -> str:
    """Truncate a date or timestamp to the first day of its month."""
    return f"trunc(date({timestamp}), 'MM')"


def hour_start(timestamp: str) -> str:
    """Truncate to the hour. Unlike ``date_trunc``, this does not apply the session time zone to exchange times."""
    return f"make_timestamp_ntz(year({timestamp}), month({timestamp}), day({timestamp}), hour({timestamp}), 0, 0)"

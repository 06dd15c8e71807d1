"""Jobs that enrich intraday bars with point-in-time joins, avoiding look-ahead bias and stale values."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.formulas import with_columns
from tickloom.operators.asof import asof_join
from tickloom.plans import inputs
from tickloom.plans.loading import load_market_indicators
from tickloom.sources.csv_files import INDICATOR_FILES
from tickloom.sources.tables import read_table
from tickloom.sources.workspace import materialize

# As-of join tolerance, long enough to cover a weekend plus a holiday.
MAX_AGE_DAYS = 4


def _load_close_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        inputs.intraday_bars(spark, data_dir).select("ticker", "ts", "close_price")
    )


def join_market_indicators(
    spark: SparkSession,
    data_dir: str,
    max_age_days: int = MAX_AGE_DAYS,
    folder: str | None = None,
) -> DataFrame:
    """As-of join each intraday bar to the latest rate and put/call values from earlier days, including their dates.

    A value becomes available at the end of its observation date, and each series is matched independently. Files are
    read from ``folder`` or the Parquet archive; a missing file logs a warning and leaves its columns null.
    """
    series = list(INDICATOR_FILES.values())
    observations = load_market_indicators(spark, data_dir, folder).selectExpr(
        "obs_date AS date",
        "line_no",
        *(f"IF(series = '{name}', obs_value, NULL) AS {name}" for name in series),
    )
    bars = with_columns(_load_close_prices(spark, data_dir), date="date(ts)")
    tolerance = timedelta(max_age_days)
    joined = asof_join(
        bars,
        observations,
        "date",
        series,
        tolerance=tolerance,
        strictly_before=True,
        arrival="line_no",
    )
    return joined.drop("date")


def intraday_predictions(
    spark: SparkSession,
    data_dir: str,
    model_name: str = "model_a",
    max_age_days: float = MAX_AGE_DAYS,
) -> DataFrame:
    """Join each intraday bar to an external model's latest prediction for its ticker as of the bar's start.

    Matches on arrival time, so late or re-scored predictions only apply once delivered, as in live trading.
    """
    predictions = read_table(spark, data_dir, "signal_feed").filter(
        F.col("model_name") == model_name
    )
    observations = predictions.selectExpr(
        "ticker",
        "scored_at AS ts",
        "~row_id AS recency",
        "struct(bar_date, prediction, prediction_proba) AS signal",
    )
    bars = _load_close_prices(spark, data_dir)
    tolerance = timedelta(max_age_days)
    joined = asof_join(
        bars, observations, "ts", ["signal"], ["ticker"], tolerance, arrival="recency"
    )
    return joined.selectExpr(*bars.columns, "signal_ts AS scored_at", "signal.*")

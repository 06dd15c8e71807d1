"""Jobs that compute indicators, labels and feature tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.formulas import with_columns
from tickloom.operators import indicators
from tickloom.operators.bars import PRICE_COLUMNS, with_price
from tickloom.operators.features import (
    FeatureSet,
    add_features,
    basic_features,
    daily_features,
    future_labels,
    technical_features,
)
from tickloom.operators.rolling import WindowRule, add_rolling, add_window_rules
from tickloom.operators.series import Series, cut_series
from tickloom.plans import inputs
from tickloom.plans.inputs import SCREEN_END, SCREEN_START

DEFAULT_WINDOW_RULES = {
    "rose": (2, lambda prices: prices[1] > prices[0]),
    "median_21": (21, lambda prices: F.sort_array(prices)[10]),
}


def _load_valid_price_series(
    spark: SparkSession, data_dir: str, lookback: int = 0, lookahead: int = 0
) -> Series:
    """Load intraday bars with a positive close as per-ticker series supporting the given lookback and lookahead."""
    bars = inputs.intraday_bars(spark, data_dir).filter("close_price > 0")
    return cut_series(bars, ["ticker"], ["ts"], lookback, lookahead).add(
        price="close_price"
    )


def _compute_intraday_indicators(
    spark: SparkSession, data_dir: str, family: indicators.IndicatorFamily
) -> DataFrame:
    series = _load_valid_price_series(spark, data_dir, family.lookback)
    return indicators.add_indicators(series, family).result(
        "ticker", "ts", *family.columns
    )


def moving_averages(
    spark: SparkSession,
    data_dir: str,
    periods: Sequence[int] = indicators.AVERAGE_PERIODS,
) -> DataFrame:
    """Compute moving averages of the close, the close relative to each, and trend flags per intraday bar."""
    return _compute_intraday_indicators(
        spark, data_dir, indicators.moving_average_indicators(periods)
    )


def price_features(
    spark: SparkSession,
    data_dir: str,
    periods: Sequence[int] = indicators.RETURN_PERIODS,
) -> DataFrame:
    """Compute returns, spreads, the close's position in the range, and opening gaps per intraday bar."""
    return _compute_intraday_indicators(
        spark, data_dir, indicators.price_indicators(periods)
    )


def volatility_features(
    spark: SparkSession,
    data_dir: str,
    periods: Sequence[int] = indicators.VOLATILITY_PERIODS,
) -> DataFrame:
    """Compute rolling volatility, bands around the moving average, and true range per intraday bar."""
    return _compute_intraday_indicators(
        spark, data_dir, indicators.volatility_indicators(periods)
    )


def volume_features(
    spark: SparkSession,
    data_dir: str,
    periods: Sequence[int] = indicators.VOLUME_PERIODS,
) -> DataFrame:
    """Compute volume changes, their volatility, relative volume and on-balance volume per intraday bar."""
    family = indicators.volume_indicators(periods)
    series = indicators.add_on_balance_volume(
        _load_valid_price_series(spark, data_dir, family.lookback)
    )
    return indicators.add_indicators(series, family).result(
        "ticker", "ts", *family.columns, "obv"
    )


def macd_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponential moving averages and MACD per intraday bar, using each ticker's full history."""
    series = indicators.add_macd(
        _load_valid_price_series(spark, data_dir, indicators.MACD_LOOKBACK)
    )
    return series.result("ticker", "ts", "ema_12", "ema_26", *indicators.MACD_COLUMNS)


def relative_strength(
    spark: SparkSession, data_dir: str, period: int = indicators.RSI_PERIOD
) -> DataFrame:
    """Compute the relative strength index (RSI) and its average gain and loss per intraday bar."""
    series = _load_valid_price_series(spark, data_dir, indicators.rsi_lookback(period))
    series = indicators.add_rsi(series, period)
    return series.result("ticker", "ts", "avg_gain", "avg_loss", f"rsi_{period}")


def forward_labels(
    spark: SparkSession,
    data_dir: str,
    lookahead: int = 1,
    methods: Sequence[str] = ("binary", "threshold"),
) -> DataFrame:
    """Compute each intraday bar's forward return and derive one label per method."""
    return future_labels(
        _load_valid_price_series(spark, data_dir, lookahead=lookahead),
        lookahead,
        methods,
    )


def daily_labels(
    spark: SparkSession,
    data_dir: str,
    lookahead: int = 1,
    methods: Sequence[str] = ("binary", "threshold"),
) -> DataFrame:
    """Compute each daily bar's forward return from adjusted prices and derive one label per method.

    Bars without a positive price get a null return and null labels, and are skipped when computing other bars' returns.
    """
    bars = with_price(inputs.daily_bars(spark, data_dir))
    bars = with_columns(
        bars, is_priced="(price > 0) IS TRUE", price="IF(price > 0, price, NULL)"
    )
    labelled = future_labels(
        Series(bars, ["ticker", "is_priced"], ["bar_date"]), lookahead, methods
    )
    label_exprs = {
        f"label_{method}": f"IF(is_priced, label_{method}, NULL)" for method in methods
    }
    return with_columns(labelled, **label_exprs).drop("is_priced")


def rolling_custom_statistic(
    spark: SparkSession,
    data_dir: str,
    rules: Mapping[str, tuple[int, WindowRule]] = DEFAULT_WINDOW_RULES,
) -> DataFrame:
    """Compute custom rolling statistics of the close per intraday bar, specified as ``name: (window_size, rule)``."""
    series = _load_valid_price_series(
        spark, data_dir, max(window_size for window_size, _ in rules.values())
    )
    return add_window_rules(series, "close_price", rules).result("ticker", "ts", *rules)


def intraday_feature_matrix(
    spark: SparkSession, data_dir: str, feature_set: FeatureSet = FeatureSet()
) -> DataFrame:
    """Build the full intraday feature table with next-bar labels, splitting skewed tickers across tasks."""
    bars = inputs.intraday_bars(spark, data_dir)
    return technical_features(
        cut_series(bars, ["ticker"], ["ts"], feature_set.lookback, lookahead=1),
        feature_set,
    )


def feature_matrix(
    spark: SparkSession, data_dir: str, feature_set: FeatureSet = FeatureSet()
) -> DataFrame:
    """Compute the 54 technical features and next-day label for each daily bar after its ticker's warm-up period."""
    return daily_features(inputs.daily_bars(spark, data_dir), feature_set)


def technical_indicators(
    spark: SparkSession, data_dir: str, feature_set: FeatureSet = FeatureSet()
) -> DataFrame:
    """Return all daily bars with missing values filled and indicators added; indicators are null during warm-up."""
    series = add_features(
        Series(inputs.daily_bars(spark, data_dir), ["ticker"], ["bar_date"]),
        feature_set,
    )
    bar_columns = [
        "ticker",
        "bar_date",
        *PRICE_COLUMNS,
        "price",
        "double(volume) AS volume",
    ]
    return series.result(*bar_columns, *feature_set.indicator_names)


def basic_feature_matrix(
    spark: SparkSession, data_dir: str, start: str = SCREEN_START, end: str = SCREEN_END
) -> DataFrame:
    """Compute the 21 features and next-day label used by the universe screens."""
    return basic_features(inputs.daily_bars(spark, data_dir, start, end))


def price_chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return close, 20- and 50-day moving averages and volume for charts. Nulls are kept so gaps stay visible."""
    bars = with_price(inputs.daily_bars(spark, data_dir))
    series = add_rolling(
        Series(bars, ["ticker"], ["bar_date"]),
        {"ma_20": ("price", 20), "ma_50": ("price", 50)},
    )
    return series.result(
        "ticker", "bar_date", "close_price", "ma_20", "ma_50", "volume"
    )

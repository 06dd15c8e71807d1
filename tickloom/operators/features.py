"""Labels and feature tables for model training."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tickloom.functions.formulas import all_not_null, flag, number, safe_divide
from tickloom.operators import indicators
from tickloom.operators.bars import OHLCV
from tickloom.operators.cleaning import fill_backward, fill_gaps
from tickloom.operators.partitions import repartition_by_input_size
from tickloom.operators.series import Series

# Feature pairs that are multiplied to create interaction features.
INTERACTION_PAIRS = (
    ("ma_5", "ma_20"),
    ("macd", "macd_signal"),
    ("vol_ratio", "return_1d"),
    ("volatility_20d", "return_5d"),
)
LABEL_THRESHOLD = 0.01
# The only state that features carry over from bars before their windows.
RUNNING_STATE_COLUMNS = (*indicators.MACD_STATE, "obv")
NEXT_BAR_DIRECTION = indicators.IndicatorFamily(
    ["next_rose"], lookback=0, derived={"next_rose": "lead(price) {over} > price"}
)

# Calendar periods used by the basic feature set, mapped to their lengths in trading days.
CALENDAR_PERIODS = {"1w": 5, "1m": 21, "3m": 63, "6m": 126, "1y": 252}
BASIC_FEATURES = {
    **{
        name: name
        for name in (
            "open_price",
            "high_price",
            "low_price",
            "volume",
            "ma_5",
            "ma_10",
            "ma_20",
            "macd",
        )
    },
    "macd_h": "macd_histogram",
    "macd_s": "macd_signal",
    "vol_1d": "vol_1d",
    **{f"vol_{name}": f"vol_{period}d" for name, period in CALENDAR_PERIODS.items()},
    **{
        f"vol_std_{name}": f"vol_std_{period}d"
        for name, period in CALENDAR_PERIODS.items()
    },
}


@dataclass(frozen=True)
class FeatureSet:
    """Configuration of the technical features to build; the defaults produce 54 features.

    ``backward_fill`` fills a gap with the next known value. Use ``forward_fill`` to avoid look-ahead bias.
    """

    ma_periods: Sequence[int] = indicators.AVERAGE_PERIODS
    volume_periods: Sequence[int] = indicators.VOLUME_PERIODS
    return_periods: Sequence[int] = indicators.RETURN_PERIODS
    volatility_periods: Sequence[int] = indicators.VOLATILITY_PERIODS
    interaction_pairs: Sequence[Sequence[str]] = INTERACTION_PAIRS
    fill_method: str = "backward_fill"

    @property
    def families(self) -> list[indicators.IndicatorFamily]:
        """The windowed indicator families: moving average, volume, price and volatility."""
        return [
            indicators.moving_average_indicators(self.ma_periods),
            indicators.volume_indicators(self.volume_periods),
            indicators.price_indicators(self.return_periods),
            indicators.volatility_indicators(self.volatility_periods),
        ]

    @property
    def indicator_names(self) -> list[str]:
        """Feature names in column order, excluding interactions."""
        averages, volume, price, volatility = (
            family.columns for family in self.families
        )
        return [
            *averages,
            *indicators.MACD_COLUMNS,
            *volume,
            "obv",
            *price,
            *volatility,
        ]

    @property
    def interactions(self) -> dict[str, str]:
        """The SQL expression for each interaction; pairs that reference a missing feature are skipped."""
        available = set(self.indicator_names)
        pairs = [
            (left, right)
            for left, right in self.interaction_pairs
            if {left, right} <= available
        ]
        return {
            f"{left}_{right}_interaction": f"{left} * {right}" for left, right in pairs
        }

    @property
    def names(self) -> list[str]:
        """All feature names in column order."""
        return [*self.indicator_names, *self.interactions]

    @property
    def longest_window(self) -> int:
        """The longest feature lookback in bars, excluding running totals and exponential moving averages."""
        return max(family.lookback for family in self.families)

    @property
    def lookback(self) -> int:
        """The number of preceding bars each segment needs when a series is split into segments."""
        return max(indicators.MACD_LOOKBACK, self.longest_window)


def future_labels(bars: Series, lookahead: int, methods: Sequence[str]) -> DataFrame:
    """Return each bar's ``future_return`` over ``lookahead`` bars (null near the end) and one label per method."""
    if lookahead < 1:
        raise ValueError(f"The lookahead must be at least one bar, not {lookahead}")
    labels = [f"{label_expr(method)} AS label_{method}" for method in methods]
    series = bars.add(
        future_return=f"{safe_divide(bars.lead('price', lookahead), 'price')} - 1"
    )
    return series.result(*bars.keys, *bars.order, "future_return", *labels)


def label_expr(method: str, threshold: float = LABEL_THRESHOLD) -> str:
    """Build a label from ``future_return``: ``binary`` is 1 for a gain, ``threshold`` is 1 or -1 for a large move."""
    threshold_literal = number(threshold)
    exprs = {
        "binary": flag("future_return > 0"),
        "threshold": f"CASE WHEN future_return > {threshold_literal} THEN 1 WHEN future_return < -{threshold_literal} THEN -1 ELSE 0 END",
    }
    if method not in exprs:
        raise ValueError(
            f"Unknown labelling method {method!r}; choose from {', '.join(exprs)}"
        )
    return exprs[method]


def add_features(bars: Series, feature_set: FeatureSet, resume: bool = False) -> Series:
    """Fill missing values, then add the features and a ``label`` that is 1 if the next bar's price is higher.

    With ``resume``, a series may start with a filled bar that holds the ``RUNNING_STATE_COLUMNS`` of a previous run.
    """
    close_columns = [
        name for name in ("adj_close", "close_price") if name in bars.rows.columns
    ]
    series = fill_gaps(
        bars, list(dict.fromkeys([*OHLCV, *close_columns])), feature_set.fill_method
    )
    series = indicators.add_on_balance_volume(
        series.add(price=f"coalesce({', '.join(close_columns)})"), resume
    )
    families = [*feature_set.families, NEXT_BAR_DIRECTION]
    series = indicators.add_macd(series, resume).trim(feature_set.longest_window)
    return indicators.add_indicators(series, *families).add(
        **feature_set.interactions, label=flag("next_rose")
    )


def technical_features(
    bars: Series, feature_set: FeatureSet = FeatureSet()
) -> DataFrame:
    """Return the features and label for each bar, dropping bars with any null feature."""
    features_df = add_features(bars, feature_set).result(
        *bars.keys, *bars.order, *feature_set.names, "label"
    )
    return features_df.filter(all_not_null(feature_set.names))


def daily_features(
    bars: DataFrame, feature_set: FeatureSet = FeatureSet()
) -> DataFrame:
    """Compute ``technical_features`` for daily bars, which must be unique by ticker and date."""
    return technical_features(
        Series(repartition_by_input_size(bars, ["ticker"]), ["ticker"], ["bar_date"]),
        feature_set,
    )


def basic_features(bars: DataFrame) -> DataFrame:
    """Compute the 21 ``BASIC_FEATURES`` and a next-bar label for deduplicated daily bars, dropping rows with nulls."""
    columns = ["open_price", "high_price", "low_price", "adj_close", "volume"]
    series = fill_backward(Series(bars, ["ticker"], ["bar_date"]), columns).add(
        price="adj_close"
    )
    families = [
        indicators.moving_average_indicators((5, 10, 20)),
        indicators.volume_indicators(),
        NEXT_BAR_DIRECTION,
    ]
    series = indicators.add_indicators(indicators.add_macd(series), *families)
    feature_exprs = [
        f"double({source}) AS {name}" for name, source in BASIC_FEATURES.items()
    ]
    return series.result(
        "ticker", "bar_date", *feature_exprs, "int(next_rose) AS label"
    ).dropna()

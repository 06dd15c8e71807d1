"""Technical indicators over a ``Series`` of bars with a ``price`` column. Windows are row-based, not time-based."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from tickloom.functions.formulas import flag, number, safe_divide
from tickloom.operators.rolling import (
    TrailingWindow,
    add_decayed_sums,
    add_rolling,
    decay_lookback,
)
from tickloom.operators.series import CUMULATIVE_FRAME, Series

# Default indicator periods, in bars.
AVERAGE_PERIODS = (5, 10, 20, 50, 200)
TREND_PAIRS = ((5, 10), (10, 20), (20, 50))
VOLUME_PERIODS = (1, 5, 21, 63, 126, 252)
RETURN_PERIODS = (1, 5, 10, 21, 63)
VOLATILITY_PERIODS = (5, 10, 20, 60)
VOLUME_AVERAGE_PERIOD = 20
BAND_PERIOD = 20
TRUE_RANGE_PERIOD = 14
FAST_SPAN, SLOW_SPAN, SIGNAL_SPAN = 12, 26, 9
RSI_PERIOD = 14

GAP_THRESHOLD = 0.02
# Relative tolerance for floating-point error when comparing moving averages.
TREND_TOLERANCE = 1e-10

MACD_COLUMNS = ("macd", "macd_signal", "macd_histogram", "macd_crossover")
MACD_STATE = ("bars_seen", "fast_lag", "slow_lag", "signal_level")


@dataclass(frozen=True)
class IndicatorFamily:
    """Related indicators computed in three steps: per-bar inputs, rolling statistics and derived expressions.

    In an expression, ``{over}`` is a placeholder for the series' window. Families added together share each step's passes.
    """

    columns: Sequence[str]
    lookback: int
    inputs: dict[str, str] = field(default_factory=dict)
    means: dict[str, TrailingWindow] = field(default_factory=dict)
    deviations: dict[str, TrailingWindow] = field(default_factory=dict)
    derived: dict[str, str] = field(default_factory=dict)


def add_indicators(series: Series, *families: IndicatorFamily) -> Series:
    """Add the columns of the given indicator families."""
    inputs = {}
    means = {}
    deviations = {}
    derived = {}
    for family in families:
        inputs |= {
            name: expr.format(over=series.over())
            for name, expr in family.inputs.items()
        }
        means |= family.means
        deviations |= family.deviations
        derived |= {
            name: expr.format(over=series.over())
            for name, expr in family.derived.items()
        }
    return add_rolling(series.add(**inputs), means, deviations).add(**derived)


def _earlier(column: str, offset: int = 1) -> str:
    return f"lag({column}, {offset}) {{over}}"


def _price_return(period: int) -> str:
    return f"{safe_divide('price', _earlier('price', period))} - 1"


def moving_average_indicators(
    periods: Sequence[int] = AVERAGE_PERIODS,
) -> IndicatorFamily:
    """Define moving averages, price-to-average ratios, and flags for a fast average being above a slow one."""
    ratios = {
        f"ma_{period}_ratio": safe_divide("price", f"ma_{period}") for period in periods
    }
    trends = {
        f"ma_{fast}_{slow}_cross": flag(
            f"ma_{fast} - ma_{slow} > {number(TREND_TOLERANCE)} * abs(ma_{slow})"
        )
        for fast, slow in TREND_PAIRS
        if fast in periods and slow in periods
    }
    return IndicatorFamily(
        columns=[
            *(
                name
                for period in periods
                for name in (f"ma_{period}", f"ma_{period}_ratio")
            ),
            *trends,
        ],
        lookback=max(periods),
        means={f"ma_{period}": ("price", period) for period in periods},
        derived=ratios | trends,
    )


def volume_indicators(periods: Sequence[int] = VOLUME_PERIODS) -> IndicatorFamily:
    """Define log volume changes, their rolling standard deviations, and the ratio of volume to its moving average."""
    positive_volume = "IF(volume > 0, double(volume), NULL)"
    ma_column = f"vol_ma_{VOLUME_AVERAGE_PERIOD}"
    changes = {
        f"vol_{period}d": f"ln({positive_volume} / {_earlier(positive_volume, period)})"
        for period in (1, *periods)
    }
    names = [
        name
        for period in periods
        for name in (f"vol_{period}d", f"vol_std_{period}d")
        if name != "vol_std_1d"
    ]
    return IndicatorFamily(
        columns=[*names, ma_column, "vol_ratio"],
        lookback=max(*periods, VOLUME_AVERAGE_PERIOD),
        inputs={"vol_1d": changes.pop("vol_1d")},
        means={ma_column: ("volume", VOLUME_AVERAGE_PERIOD)},
        deviations={
            f"vol_std_{period}d": ("vol_1d", period) for period in periods if period > 1
        },
        derived={**changes, "vol_ratio": safe_divide("volume", ma_column)},
    )


def price_indicators(periods: Sequence[int] = RETURN_PERIODS) -> IndicatorFamily:
    """Define returns, intrabar spreads, the position of the close in the high-low range, and opening gaps."""
    prev_close = _earlier("close_price")
    exprs = {
        **{f"return_{period}d": _price_return(period) for period in periods},
        "hl_spread": safe_divide("high_price - low_price", "close_price"),
        "oc_spread": safe_divide("close_price - open_price", "open_price"),
        "price_position": safe_divide(
            "close_price - low_price", "high_price - low_price"
        ),
        "gap_up": flag(
            f"{safe_divide(f'open_price - {prev_close}', prev_close)} > {number(GAP_THRESHOLD)}"
        ),
        "gap_down": flag(
            f"{safe_divide(f'{prev_close} - open_price', prev_close)} > {number(GAP_THRESHOLD)}"
        ),
    }
    return IndicatorFamily(columns=list(exprs), lookback=max(periods), derived=exprs)


def volatility_indicators(
    periods: Sequence[int] = VOLATILITY_PERIODS,
) -> IndicatorFamily:
    """Define return volatility, bands at twice that volatility around the moving average, and the true range."""
    prev_close = _earlier("close_price")
    true_range = f"greatest(high_price - low_price, abs(high_price - {prev_close}), abs(low_price - {prev_close}))"
    upper, lower = (
        f"(ma_{BAND_PERIOD} {sign} 2 * volatility_{BAND_PERIOD}d)" for sign in "+-"
    )
    return IndicatorFamily(
        columns=[
            *(f"volatility_{period}d" for period in periods),
            "bb_upper",
            "bb_lower",
            "bb_position",
            "tr",
            "atr",
        ],
        lookback=max(*periods, BAND_PERIOD, TRUE_RANGE_PERIOD),
        inputs={
            "return_1d": _price_return(1),
            "tr": f"IF(high_price IS NULL OR low_price IS NULL OR {prev_close} IS NULL, NULL, {true_range})",
        },
        means={
            f"ma_{BAND_PERIOD}": ("price", BAND_PERIOD),
            "atr": ("tr", TRUE_RANGE_PERIOD),
        },
        deviations={
            f"volatility_{period}d": ("return_1d", period)
            for period in (*periods, BAND_PERIOD)
        },
        derived={
            "bb_upper": upper,
            "bb_lower": lower,
            "bb_position": safe_divide(f"price - {lower}", f"{upper} - {lower}"),
        },
    )


def _with_price_changes(series: Series) -> Series:
    """Add the price ``_change`` and row numbers unless already present, so that indicators can share them."""
    if "_change" in series.rows.columns:
        return series
    return series.with_row_numbers(_change=f"price - {series.lag('price')}")


def add_on_balance_volume(series: Series, resume: bool = False) -> Series:
    """Add ``obv``, a running total that adds the volume when the price rises and subtracts it on all other bars.

    With ``resume``, a series may start with a bar that holds the ``obv`` of a previous run.
    """
    signed_volume = "IF(_change > 0, 1, -1) * double(volume)"
    series = _with_price_changes(series).add(
        _flow=f"coalesce(obv, {signed_volume})" if resume else signed_volume
    )
    return (
        series.add_running_total("obv", "_flow")
        .add(obv="IF(volume IS NULL, NULL, obv)")
        .drop("_flow")
    )


def _decay(span: int) -> float:
    return 1 - 2 / (span + 1)


MACD_LOOKBACK = decay_lookback(_decay(SLOW_SPAN)) + SLOW_SPAN + SIGNAL_SPAN


def add_macd(series: Series, resume: bool = False) -> Series:
    """Add ``ema_12``, ``ema_26``, ``MACD_COLUMNS`` and the ``MACD_STATE`` after each bar.

    Each EMA is tracked as an offset from the price, so a constant price gives a MACD of exactly 0.
    With ``resume``, a series may start with a bar that holds the final state of a previous run.
    """
    if not resume:
        series = series.add(
            bars_seen="bigint(NULL)", **dict.fromkeys(MACD_STATE[1:], "double(NULL)")
        )
    fast_decay = _decay(FAST_SPAN)
    slow_decay = _decay(SLOW_SPAN)
    signal_decay = _decay(SIGNAL_SPAN)
    row_offset = (
        f"coalesce(first(bars_seen) {series.over(CUMULATIVE_FRAME)} - 1, 0)"
        if resume
        else "0L"
    )
    series = _with_price_changes(series).add(bars_seen=f"{row_offset} + _row")
    series = add_decayed_sums(
        series,
        fast_lag=(f"coalesce(fast_lag, {number(-fast_decay)} * _change)", fast_decay),
        slow_lag=(f"coalesce(slow_lag, {number(-slow_decay)} * _change)", slow_decay),
    )
    series = series.add(macd=f"IF(bars_seen >= {SLOW_SPAN}, fast_lag - slow_lag, NULL)")
    weighted_macd = (
        f"IF(bars_seen = {SLOW_SPAN}, 1D, {number(1 - signal_decay)}) * macd"
    )
    series = add_decayed_sums(
        series, signal_level=(f"coalesce(signal_level, {weighted_macd})", signal_decay)
    )
    signal_line = f"IF(bars_seen >= {SLOW_SPAN + SIGNAL_SPAN - 1}, signal_level, NULL)"
    return series.add(
        **{f"ema_{FAST_SPAN}": f"IF(bars_seen >= {FAST_SPAN}, price + fast_lag, NULL)"},
        **{f"ema_{SLOW_SPAN}": f"IF(bars_seen >= {SLOW_SPAN}, price + slow_lag, NULL)"},
        macd_signal=signal_line,
        macd_histogram=f"macd - {signal_line}",
        macd_crossover=flag(f"macd > {signal_line}"),
    )


def rsi_lookback(period: int = RSI_PERIOD) -> int:
    """Return the number of preceding bars that contribute to the relative strength index."""
    return decay_lookback(1 - 1 / period) + period + 1


def add_rsi(series: Series, period: int = RSI_PERIOD) -> Series:
    """Add Wilder's ``avg_gain``, ``avg_loss`` and ``rsi_<period>``. The averages are seeded with simple means."""
    decay = 1 - 1 / period
    first_valid_row = period + 1
    # Scale up the warm-up changes to offset their decay, so that they are equally weighted at the first valid row.
    weight = f"IF(_row < {first_valid_row}, pow({number(decay)}, _row - {first_valid_row}), 1D) / {period}"
    series = add_decayed_sums(
        _with_price_changes(series),
        avg_gain=(f"greatest(_change, 0D) * {weight}", decay),
        avg_loss=(f"greatest(-_change, 0D) * {weight}", decay),
    )
    series = series.add(
        **{
            name: f"IF(_row >= {first_valid_row}, {name}, NULL)"
            for name in ("avg_gain", "avg_loss")
        }
    )
    return series.add(
        **{f"rsi_{period}": f"100 * {safe_divide('avg_gain', 'avg_gain + avg_loss')}"}
    )

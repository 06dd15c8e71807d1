"""Trading rules for a long-only strategy that holds one position at a time."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import product
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from tickloom.functions.formulas import number, safe_divide

log = logging.getLogger(__name__)

SIZING_METHODS = ("fixed", "volatility", "kelly", "one_share")
EXIT_REASONS = ("stop_loss", "take_profit", "reversal", "max_hold")
KELLY_CAP = 0.25


def kelly_fraction(
    win_rate: float = 0.55, average_win: float = 0.05, average_loss: float = 0.03
) -> float:
    """Return the fraction of cash to allocate under the Kelly criterion, clamped between 0 and ``KELLY_CAP``."""
    payoff_ratio = average_win / average_loss
    return min(max(win_rate - (1 - win_rate) / payoff_ratio, 0.0), KELLY_CAP)


@dataclass(frozen=True)
class Strategy:
    """Entry and exit rules, position sizing and transaction costs. ``None`` disables a rule.

    Orders are placed at a bar's close and filled at the next bar's open. ``enter_when`` and ``exit_when`` are SQL
    conditions on the feed, so any signal can drive a backtest.
    """

    enter_when: str = "prediction = 1"
    prob_threshold: float | None = 0.6
    exit_when: str = "prediction = 0"
    stop_loss_pct: float | None = 0.05
    take_profit_pct: float | None = 0.10
    max_hold_period: int | None = 20
    sizing: str = "fixed"
    risk_per_trade: float = 0.02
    kelly_stake: float = kelly_fraction()
    min_cash: float | None = None
    refuse_uncovered: bool = False
    initial_capital: float = 10_000.0
    commission: float = 0.001
    slippage_bps: float = 0
    # Adverse price move for an order equal to the bar's volume. Scales with the square root of the participation rate.
    market_impact: float = 0.0

    def __post_init__(self) -> None:
        if self.sizing not in SIZING_METHODS:
            raise ValueError(
                f"Unknown sizing {self.sizing!r}; choose from {', '.join(SIZING_METHODS)}"
            )
        for name in ("initial_capital", "max_hold_period"):
            if getattr(self, name) is not None and not getattr(self, name) > 0:
                raise ValueError(f"{name} must be positive")
        rate_fields = (
            "stop_loss_pct",
            "take_profit_pct",
            "risk_per_trade",
            "commission",
            "slippage_bps",
            "market_impact",
        )
        for name in ("prob_threshold", "kelly_stake", "min_cash", *rate_fields):
            if getattr(self, name) is not None and not getattr(self, name) >= 0:
                raise ValueError(f"{name} must not be negative")

    @property
    def stop_level(self) -> float | None:
        """Stop-loss level as a multiple of the entry close. Triggered by a close at or below it."""
        return None if self.stop_loss_pct is None else 1 - self.stop_loss_pct

    @property
    def target_level(self) -> float | None:
        """Take-profit level as a multiple of the entry close. Triggered by a close at or above it."""
        return None if self.take_profit_pct is None else 1 + self.take_profit_pct

    @property
    def slippage(self) -> float:
        """Slippage as a fraction of the open price."""
        return self.slippage_bps / 10_000

    @property
    def entry_formula(self) -> str:
        """SQL predicate for the bars that trigger an entry when no position is open."""
        meets_threshold = (
            "true"
            if self.prob_threshold is None
            else f"prediction_proba >= {number(self.prob_threshold)}"
        )
        return f"coalesce(({self.enter_when}) AND {meets_threshold}, false)"

    @property
    def exit_formula(self) -> str:
        """SQL predicate for the bars where the signal reverses."""
        return f"coalesce({self.exit_when}, false)"

    @property
    def stake_formula(self) -> str:
        """SQL expression for the fraction of cash to allocate to an entry on the current bar."""
        risk = number(self.risk_per_trade)
        sizing_exprs = {
            "volatility": safe_divide(risk, "volatility", otherwise=0),
            "kelly": number(self.kelly_stake),
        }
        return sizing_exprs.get(self.sizing, risk)

    @property
    def depends_on_history(self) -> bool:
        """Whether a flat run's next trades can depend on earlier bars through cash, position size or a custom signal."""
        has_custom_signal = (self.enter_when, self.exit_when) != (
            Strategy.enter_when,
            Strategy.exit_when,
        )
        return (
            has_custom_signal
            or self.refuse_uncovered
            or self.min_cash is not None
            or self.sizing == "volatility"
        )

    def sized_by(self, sizing: str) -> Strategy:
        """Return a copy with the given sizing. Non-fixed sizing can exceed available cash, so such orders are rejected."""
        return replace(self, sizing=sizing, refuse_uncovered=sizing != "fixed")


def exit_rule(
    close: str,
    entry_close: str,
    reversal: str,
    bars_held: str,
    setting: Callable[[str], str],
) -> str:
    """Build a SQL expression for the ``EXIT_REASONS`` index of the first exit rule triggered on a bar, or null.

    ``setting`` maps the name of a strategy setting to its SQL expression.
    """
    conditions = {
        "stop_loss": f"{close} <= {entry_close} * {setting('stop_level')}",
        "take_profit": f"{close} >= {entry_close} * {setting('target_level')}",
        "reversal": reversal,
        "max_hold": f"{bars_held} >= int({setting('max_hold_period')})",
    }
    branches = (
        f"WHEN {conditions[name]} THEN {index}"
        for index, name in enumerate(EXIT_REASONS)
    )
    return f"CASE {' '.join(branches)} END"


def exit_reason(index_expr: str) -> str:
    """Build a SQL expression that maps an ``exit_rule`` index to its name."""
    return f"get(array{EXIT_REASONS}, {index_expr})"


ONE_SHARE = Strategy(
    prob_threshold=None,
    stop_loss_pct=None,
    take_profit_pct=None,
    max_hold_period=None,
    min_cash=100.0,
).sized_by("one_share")


def build_strategy_grid(
    base_strategy: Strategy,
    grid: Mapping[str, Sequence[Any]],
    feed_df: DataFrame | None = None,
) -> dict[int, Strategy]:
    """Build a strategy for each parameter combination in the grid, keyed by a 1-based ID.

    Combinations that are invalid, or whose conditions do not resolve against ``feed_df``, are logged and skipped.
    """
    strategies = {}
    for params_id, values in enumerate(product(*grid.values()), start=1):
        settings = dict(zip(grid, values))
        try:
            rules = replace(base_strategy, **settings)
            if feed_df is not None:
                feed_df.selectExpr(rules.entry_formula, rules.exit_formula)
            strategies[params_id] = rules
        except (AnalysisException, TypeError, ValueError) as exc:
            log.warning("Skipping combination %d %s: %s", params_id, settings, exc)
    if not strategies:
        raise ValueError("The grid holds no valid combination")
    return strategies

"""Jobs for stateful strategy backtests, shared-cash backtests and profit attribution."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.formulas import aggregate_by
from tickloom.operators import backtest, shared_cash
from tickloom.operators.attribution import attribute_profit
from tickloom.operators.backtest import RESULT_METRICS, RUN_KEYS
from tickloom.operators.stateful import StatefulStrategy, simulate_stateful_accounts
from tickloom.operators.strategy import Strategy
from tickloom.plans import inputs
from tickloom.plans.backtests import trade_fills
from tickloom.sources.results import save_result
from tickloom.sources.tables import read_table
from tickloom.sources.workspace import resolve_output_folder

CONFIDENT_BUY_CONDITION = (
    "bar.prediction = 1 AND bar.prediction_proba >= setting.threshold"
)
# Exits when the close falls 5% below the highest close since entry.
TRAILING_STOP = StatefulStrategy(
    enter_when=CONFIDENT_BUY_CONDITION,
    exit_when="bar.close_price <= setting.trail * memory.peak",
    settings={"threshold": 0.6, "trail": 0.95},
    memory={"peak": None},
    on_bar={"peak": "greatest(memory.peak, bar.close_price)"},
    on_entry={"peak": "bar.close_price"},
)
# Follows the standard rules, but blocks re-entry for N bars after N consecutive losing trades.
LOSS_COOLDOWN = StatefulStrategy(
    enter_when=f"{CONFIDENT_BUY_CONDITION} AND bar.bar_no > memory.exit_bar + memory.losses",
    exit_when="""bar.close_price <= account.entry_close * setting.stop
        OR bar.close_price >= account.entry_close * setting.target
        OR bar.prediction = 0 OR account.bars_held >= setting.max_hold""",
    settings={"threshold": 0.6, "stop": 0.95, "target": 1.1, "max_hold": 20},
    memory={"losses": 0, "exit_bar": 0},
    on_exit={
        "losses": "IF(bar.close_price < account.entry_close, memory.losses + 1, 0)",
        "exit_bar": "bar.bar_no",
    },
)


def stateful_strategy_backtest(
    spark: SparkSession,
    data_dir: str,
    strategies: Mapping[str, StatefulStrategy | Mapping[str, Any]] | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Backtest every run with each stateful strategy. Writes ``daily_returns``.

    ``strategies`` maps names to a ``StatefulStrategy`` or its fields. Defaults to a trailing stop and a loss cooldown.
    """
    by_name = strategies or {
        "trailing_stop": TRAILING_STOP,
        "loss_pause": LOSS_COOLDOWN,
    }
    by_name = {
        name: StatefulStrategy(**spec) if isinstance(spec, Mapping) else spec
        for name, spec in by_name.items()
    }
    accounts = simulate_stateful_accounts(
        inputs.load_external_prediction_feed(spark, data_dir), by_name
    )
    accounts = save_result(
        accounts,
        resolve_output_folder(spark, output_dir, "stateful_strategy_backtest"),
        "daily_returns",
    )
    return backtest.summarize_accounts(accounts, [*RUN_KEYS, "strategy"]).select(
        *RUN_KEYS, "strategy", *RESULT_METRICS
    )


def shared_cash_backtest(
    spark: SparkSession,
    data_dir: str,
    max_positions: Sequence[int] = (1, 10, 50),
    rules: Strategy = Strategy(),
    output_dir: str | None = None,
) -> DataFrame:
    """Run a daily backtest of the universe with one shared account per model and position limit. Writes ``trades``."""
    bars = shared_cash.signal_bars(
        inputs.load_external_prediction_feed(spark, data_dir), rules
    )
    trades = shared_cash.shared_trades(bars, rules, max_positions)
    trades = save_result(
        trades,
        resolve_output_folder(spark, output_dir, "shared_cash_backtest"),
        "trades",
    )
    return shared_cash.shared_accounts(bars, trades, rules, max_positions).drop(
        "daily_return"
    )


def profit_attribution(
    spark: SparkSession, data_dir: str, rules: Strategy = Strategy()
) -> DataFrame:
    """Aggregate realised profit by model, sector, ticker and month, with all subtotals in one table.

    Each ticker's sector comes from its first entry across all ticker lists.
    """
    sectors = aggregate_by(
        read_table(spark, data_dir, "ticker_lists"),
        ["ticker"],
        sector="min_by(sector, entry_id)",
    )
    return attribute_profit(trade_fills(spark, data_dir, rules), sectors)

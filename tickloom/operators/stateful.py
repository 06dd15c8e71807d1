"""Backtests of user-defined strategies that keep state across bars and trades.

A strategy is a set of SQL expressions, so the simulation stays in the JVM. Each run's daily bars are collected once
into an array, whose size is bounded by the calendar, and every strategy folds over that array.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.folds import StateSchema, bind_variables
from tickloom.functions.formulas import with_columns, number, aggregate_by
from tickloom.operators.replay import RUN_KEYS, RUN_KEYS_TICKER_FIRST, with_returns
from tickloom.operators.strategy import Strategy

ACCOUNT_STATE = StateSchema(
    cash="double",
    shares="double",
    in_position="boolean",
    entry_close="double",
    bars_held="int",
)
DAILY_SNAPSHOT = StateSchema(
    bar_date="date",
    cash="double",
    shares="double",
    equity="double",
    bought="boolean",
    net_profit="double",
)


@dataclass(frozen=True)
class StatefulStrategy:
    """Entry, exit, position sizing and state update rules, as SQL expressions that can reference four structs:

    - ``bar``: all feed columns, such as ``close_price`` and ``prediction``, plus the 1-based ``bar_no``;
    - ``account``, after the bar's fill: ``cash``, ``shares``, ``in_position``, ``entry_close`` and ``bars_held``;
    - ``setting``: the given ``settings``;
    - ``memory``: the strategy's numeric state variables, initialized to the given values. None maps to null.

    ``on_bar`` updates state variables before each decision; ``on_entry`` and ``on_exit`` update them after an entry or
    exit decision. All expressions in one hook read the values from before that hook. A null condition counts as false.
    Orders are placed at a bar's close and filled at the next open. A bar never triggers both an exit and an entry.
    """

    enter_when: str
    exit_when: str
    settings: Mapping[str, float | None] = field(default_factory=dict)
    memory: Mapping[str, float | None] = field(default_factory=dict)
    on_bar: Mapping[str, str] = field(default_factory=dict)
    on_entry: Mapping[str, str] = field(default_factory=dict)
    on_exit: Mapping[str, str] = field(default_factory=dict)
    # Fraction of cash to allocate per entry. The entry is skipped unless this is positive.
    stake: str = number(Strategy.risk_per_trade)
    initial_capital: float = Strategy.initial_capital
    commission: float = Strategy.commission

    def __post_init__(self) -> None:
        if unknown_names := sorted(
            {*self.on_bar, *self.on_entry, *self.on_exit} - self.memory.keys()
        ):
            raise ValueError(f"The memory has no {', '.join(unknown_names)}")
        if not (self.initial_capital > 0 and self.commission >= 0):
            raise ValueError(
                "The capital must be positive, and the commission must not be negative"
            )


def _build_simulation_expr(rules: StatefulStrategy) -> str:
    """Build a SQL expression that folds over a run's ``bars`` and returns an array of one ``DAILY_SNAPSHOT`` per bar."""
    # Add a placeholder because a struct needs at least one field.
    initial_memory = {"_": None, **rules.memory}
    settings = {"_": None, **rules.settings}
    memory_schema = StateSchema(**dict.fromkeys(initial_memory, "double"))
    # ``ordered`` is the share count of the pending buy order; ``outlay`` is the cost basis of the open position.
    order_fields = {
        "ordered": "double",
        "sells": "boolean",
        "outlay": "double",
        "close": "double",
    }
    state_schema = StateSchema(
        day=DAILY_SNAPSHOT.type,
        account=ACCOUNT_STATE.type,
        memory=memory_schema.type,
        **order_fields,
    )

    def build_memory_update(updates: Mapping[str, str]) -> str:
        field_exprs = {
            name: f"({updates.get(name, f'memory.{name}')})" for name in initial_memory
        }
        return memory_schema.of(**field_exprs) if updates else "memory"

    def build_next_state(prev_state: str) -> tuple[str, str]:
        cost = f"was.ordered * bar.open_price * (1 + {number(rules.commission)})"
        proceeds = f"IF(was.sells, was.account.shares * bar.open_price * (1 - {number(rules.commission)}), NULL)"
        is_buying = "was.ordered IS NOT NULL"
        is_holding = "was.account.in_position AND NOT was.sells"
        account = ACCOUNT_STATE.of(
            cash=f"was.account.cash + coalesce(-{cost}, {proceeds}, 0D)",
            shares=f"coalesce(was.ordered, IF({is_holding}, was.account.shares, 0D))",
            in_position=f"{is_buying} OR {is_holding}",
            entry_close=f"CASE WHEN {is_buying} THEN was.close WHEN {is_holding} THEN was.account.entry_close END",
            bars_held=f"CASE WHEN {is_buying} THEN 1 WHEN {is_holding} THEN was.account.bars_held + 1 END",
        )
        should_enter = (
            f"NOT account.in_position AND ({rules.enter_when}) AND ({rules.stake}) > 0"
        )
        decision = f"""struct(
            IF({should_enter}, ({rules.stake}) * account.cash / bar.close_price, NULL) AS ordered,
            coalesce(account.in_position AND ({rules.exit_when}), false) AS sells)"""
        snapshot = DAILY_SNAPSHOT.of(
            bar_date="bar.bar_date",
            cash="account.cash",
            shares="account.shares",
            equity="account.cash + account.shares * bar.close_price",
            bought=is_buying,
            net_profit=f"{proceeds} - was.outlay",
        )
        post_decision_memory = f"""CASE WHEN decision.sells THEN {build_memory_update(rules.on_exit)}
            WHEN decision.ordered IS NOT NULL THEN {build_memory_update(rules.on_entry)} ELSE memory END"""
        carried_fields = {
            "outlay": f"coalesce({cost}, was.outlay)",
            "close": "bar.close_price",
            "account": "account",
        }
        next_state = state_schema.of(
            day=snapshot,
            memory=post_decision_memory,
            ordered="decision.ordered",
            sells="decision.sells",
            **carried_fields,
        )
        pre_decision_memory = bind_variables(
            build_memory_update(rules.on_bar), memory="was.memory"
        )
        return "true", bind_variables(
            next_state,
            was=prev_state,
            bar="step",
            account=account,
            memory=pre_decision_memory,
            decision=decision,
        )

    initial_state = state_schema.of(
        account=ACCOUNT_STATE.of(
            cash=number(rules.initial_capital), shares="0", in_position="false"
        ),
        memory=memory_schema.of(
            **{name: number(value) for name, value in initial_memory.items()}
        ),
        sells="false",
    )
    settings_struct = f"struct({', '.join(f'{number(value)} AS {name}' for name, value in settings.items())})"
    return bind_variables(
        f"slice({state_schema.history('bars', initial_state, build_next_state)}, 2, size(bars)).day",
        setting=settings_struct,
    )


def simulate_stateful_accounts(
    feed_df: DataFrame, strategies: Mapping[str, StatefulStrategy]
) -> DataFrame:
    """Return holdings, equity and fills per run, bar and named ``strategy``.

    Cash and state are isolated per run and strategy, and expressions cannot look ahead to later bars.
    """
    if not strategies:
        raise ValueError("There is no strategy to backtest")
    columns = [
        "bar_date",
        *(
            f"`{name}`"
            for name in feed_df.columns
            if name not in (*RUN_KEYS, "bar_date", "bar_no")
        ),
    ]
    runs_df = aggregate_by(
        feed_df,
        RUN_KEYS_TICKER_FIRST,
        bars=f"sort_array(collect_list(struct({', '.join(columns)})))",
    )
    fields = ", ".join(f"bar.{name} AS {name}" for name in columns)
    runs_df = with_columns(
        runs_df,
        bars=f"transform(bars, (bar, place) -> struct({fields}, place + 1 AS bar_no))",
    )
    runs_df = runs_df.select(
        "*", F.posexplode(F.lit(list(strategies))).alias("variant", "strategy")
    )
    branches = " ".join(
        f"WHEN {index} THEN {_build_simulation_expr(rules)}"
        for index, rules in enumerate(strategies.values())
    )
    snapshots_df = runs_df.selectExpr(
        *RUN_KEYS, "strategy", f"inline(CASE variant {branches} END)"
    )
    return with_returns(
        with_columns(snapshots_df, refused="false"),
        [*RUN_KEYS_TICKER_FIRST, "strategy"],
    )

"""Order replay, the only sequential step of a backtest: each entry depends on earlier exits and available cash.

A *run* is the daily bars for one model and ticker, so its size is bounded by the calendar. Its bars are collected into an
array and folded into *orders* entirely within the JVM. Trades, daily accounts and open positions are all derived from
those orders. Multiple strategies fold the same array, so a parameter grid reads and joins the bars only once.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from tickloom.functions.folds import StateSchema
from tickloom.functions.formulas import with_columns, number, safe_divide, aggregate_by
from tickloom.operators.series import CUMULATIVE_FRAME, Series
from tickloom.operators.strategy import Strategy, exit_reason, exit_rule
from tickloom.session import get_shuffle_partitions

RUN_KEYS = ["model_name", "ticker"]
# Spark sorts fastest when the leading key has high cardinality.
RUN_KEYS_TICKER_FIRST = ["ticker", "model_name"]
TRADE_RETURN = "(exit_close - entry_close) / entry_close"
# Losses smaller than this are floating-point error and count as break-even.
BREAK_EVEN_THRESHOLD = number(-1e-9)
SMALL_STRATEGY_COUNT = 8

# A buy, sell or rejected order: its signal bar, its fill on the next bar, and the resulting account state.
# ``balance`` is the trade's cumulative cash flow, which for a sell order is the net profit.
ORDER = StateSchema(
    buys="boolean",
    refused="boolean",
    exit_rule="int",
    trade_no="bigint",
    bar_no="int",
    bar_date="date",
    close_price="double",
    fill_date="date",
    fill_price="double",
    shares="double",
    cash="double",
    balance="double",
)
# Pairs each order with the bars its holdings apply to: after its signal bar, up to and including the next order's.
HOLDINGS = """transform(orders, (placed, place) -> struct(
    placed,
    slice(bars, placed.bar_no + 1, coalesce(get(orders, place + 1).bar_no, size(bars)) - placed.bar_no) AS lasting
))"""
# The running equity peak and the maximum drawdown so far.
DRAWDOWN_STATE = StateSchema(peak="double", drawdown="double")


class _StrategyVariants:
    """Combines multiple strategies into one set of SQL expressions that branch on the ``variant`` column."""

    def __init__(self, strategies: Mapping[int, Strategy]):
        self.strategies, self.signals = strategies, {}
        for strategy in strategies.values():
            for expr in (
                strategy.entry_formula,
                strategy.exit_formula,
                strategy.stake_formula,
            ):
                self.signals.setdefault(expr, f"signal_{len(self.signals)}")

    def choose(self, build_expr: Callable[[Strategy], str]) -> str:
        """Return an expression that selects the result of ``build_expr`` for the row's variant."""
        variants_by_expr = defaultdict(list)
        for variant, strategy in self.strategies.items():
            variants_by_expr[build_expr(strategy)].append(str(variant))
        *when_exprs, else_expr = variants_by_expr
        branches = " ".join(
            f"WHEN variant IN ({', '.join(variants_by_expr[expr])}) THEN {expr}"
            for expr in when_exprs
        )
        return (
            f"CASE {branches} ELSE {else_expr} END" if when_exprs else f"({else_expr})"
        )

    def setting(self, name: str) -> str:
        """Return an expression for a numeric setting of the row's variant; null if the rule is disabled."""
        return self.choose(lambda strategy: number(getattr(strategy, name)))

    def signal(self, name: str) -> str:
        """Return an expression for the precomputed value of the variant's formula ``name`` on the current bar."""
        return self.choose(
            lambda strategy: f"step.bar.{self.signals[getattr(strategy, name)]}"
        )

    def price_pressure(self, shares: str) -> str:
        """Return an expression for the adverse market impact factor of an order of ``shares``."""
        impact_template = f"1 + {{}} * sqrt(abs({shares}) / step.next.liquidity)"
        return self.choose(
            lambda strategy: (
                impact_template.format(number(strategy.market_impact))
                if strategy.market_impact
                else "1D"
            )
        )


def _order_expr(**fields: str) -> str:
    """Build an order signalled by the current bar. On a run's last bar, all fill-dependent fields are null."""
    bar_fields = {
        "bar_no": "step.bar_no",
        "bar_date": "step.bar.bar_date",
        "close_price": "step.bar.close_price",
    }
    return ORDER.of(**bar_fields, fill_date="step.next.bar_date", **fields)


def _buy_exprs(last_order: str, variants: _StrategyVariants) -> tuple[str, str]:
    """Return the entry condition and buy order for the current bar, for a run that is flat after ``last_order``."""
    cash = f"{last_order}.cash"
    stake = variants.signal("stake_formula")
    target_shares = f"{stake} * {cash} / step.bar.close_price"
    shares = variants.choose(
        lambda strategy: "1D" if strategy.sizing == "one_share" else target_shares
    )
    price = f"step.next.open_price * (1 + {variants.setting('slippage')}) * {variants.price_pressure(shares)}"
    cost = f"({shares} * ({price}) * (1 + {variants.setting('commission')}))"
    entry_conditions = [
        variants.signal("entry_formula"),
        variants.choose(
            lambda strategy: (
                "true" if strategy.sizing == "one_share" else f"{stake} != 0"
            )
        ),
        f"coalesce({cash} > {variants.setting('min_cash')}, true)",
    ]
    should_reject = variants.choose(
        lambda strategy: f"{cost} > {cash}" if strategy.refuse_uncovered else "false"
    )
    rejected_order = _order_expr(
        refused="true", trade_no=f"{last_order}.trade_no", shares="0", cash=cash
    )
    buy_order = _order_expr(
        buys="true",
        trade_no=f"{last_order}.trade_no + 1",
        fill_price=price,
        shares=shares,
        cash=f"{cash} - {cost}",
        balance=f"-{cost}",
    )
    return (
        " AND ".join(entry_conditions),
        f"IF({should_reject}, {rejected_order}, {buy_order})",
    )


def _sell_exprs(last_order: str, variants: _StrategyVariants) -> tuple[str, str]:
    """Return the exit condition and sell order for the current bar, for the position opened by ``last_order``."""
    exit_rule_expr = exit_rule(
        close="step.bar.close_price",
        entry_close=f"{last_order}.close_price",
        reversal=variants.signal("exit_formula"),
        bars_held=f"step.bar_no - {last_order}.bar_no",
        setting=variants.setting,
    )
    shares = f"{last_order}.shares"
    price = f"step.next.open_price * (1 - {variants.setting('slippage')}) / {variants.price_pressure(shares)}"
    proceeds = f"{shares} * ({price}) * (1 - {variants.setting('commission')})"
    return f"{exit_rule_expr} IS NOT NULL", _order_expr(
        exit_rule=exit_rule_expr,
        trade_no=f"{last_order}.trade_no",
        fill_price=price,
        shares="0",
        cash=f"{last_order}.cash + {proceeds}",
        balance=f"{last_order}.balance + {proceeds}",
    )


def _replay_orders(feed: DataFrame, strategies: Mapping[int, Strategy]) -> DataFrame:
    """Return ``bars`` and ``orders`` per run, ``period`` and ``variant``. The first order deposits the initial capital."""
    variants = _StrategyVariants(strategies)
    fields = [
        "bar_date",
        "double(open_price) AS open_price",
        "double(close_price) AS close_price",
        *(
            ["liquidity"]
            if any(strategy.market_impact for strategy in strategies.values())
            else []
        ),
        *(f"{expr} AS {name}" for expr, name in variants.signals.items()),
    ]
    keys = (
        [*RUN_KEYS_TICKER_FIRST, "period"]
        if "period" in feed.columns
        else RUN_KEYS_TICKER_FIRST
    )
    runs = aggregate_by(
        with_columns(feed, _bar=f"struct({', '.join(fields)})"),
        keys,
        bars="sort_array(collect_list(_bar))",
    )
    if len(strategies) > SMALL_STRATEGY_COUNT:
        # Spark sizes partitions by bytes, which would give a large parameter grid too little parallelism.
        runs = runs.repartition(
            get_shuffle_partitions(feed.sparkSession, per_core=8),
            *RUN_KEYS_TICKER_FIRST,
        )
    runs = with_columns(
        runs,
        bar_no="sequence(1, size(bars))",
        bar="bars",
        next="slice(bars, 2, size(bars))",
    )
    runs = with_columns(
        runs,
        steps="arrays_zip(bar_no, bar, next)",
        period="int(period)" if "period" in keys else "0",
    )
    runs = with_columns(
        runs, variant=f"explode(array({', '.join(map(str, strategies))}))"
    )

    def order_transition(state: str) -> tuple[str, str]:
        (should_buy, buy_order), (should_sell, sell_order) = _buy_exprs(
            state, variants
        ), _sell_exprs(state, variants)
        return (
            f"IF({state}.buys, {should_sell}, {should_buy})",
            f"IF({state}.buys, {sell_order}, {buy_order})",
        )

    initial_state = ORDER.of(
        trade_no="0", bar_no="0", shares="0", cash=variants.setting("initial_capital")
    )
    orders = ORDER.history("steps", initial_state, order_transition)
    return runs.selectExpr(
        *RUN_KEYS, "variant", "period", "bars", f"{orders} AS orders"
    )


def trades(feed: DataFrame, strategy: Strategy) -> DataFrame:
    """Return the trades of each run, with their signals and fills."""
    orders = with_columns(
        _replay_orders(feed, {0: strategy}),
        buy="orders",
        sale="slice(orders, 2, size(orders))",
    )
    pairs = orders.selectExpr(*RUN_KEYS, "inline(arrays_zip(buy, sale))").filter(
        "buy.buys"
    )
    trades_df = pairs.selectExpr(
        *RUN_KEYS,
        "buy.trade_no",
        "buy.bar_date AS entry_date",
        "buy.close_price AS entry_close",
        "sale.bar_date AS exit_date",
        "sale.close_price AS exit_close",
        f"{exit_reason('sale.exit_rule')} AS exit_reason",
        "sale.bar_no - buy.bar_no AS bars_held",
        "buy.fill_date AS buy_date",
        "buy.fill_price AS buy_price",
        "IF(buy.fill_date IS NULL, NULL, buy.shares) AS shares",
        "sale.fill_date AS sell_date",
        "sale.fill_price AS sell_price",
        "sale.balance AS net_profit",
        "coalesce(sale.cash, buy.cash) AS cash_after",
    )
    commission = f"{number(strategy.commission)} * shares * (buy_price + coalesce(sell_price, 0D))"
    return with_columns(trades_df, trade_return=TRADE_RETURN, commission=commission)


def accounts(feed: DataFrame, strategies: Mapping[int, Strategy]) -> DataFrame:
    """Return the holdings, equity and fills per run and bar; ``variant`` identifies the strategy.

    If the feed has a ``period`` column, each period of a run starts flat, with the initial capital.
    """
    keys = [*RUN_KEYS_TICKER_FIRST, "period", "variant"]
    holdings = _replay_orders(feed, strategies).selectExpr(*keys, f"inline({HOLDINGS})")
    equity_df = holdings.selectExpr(
        *keys, "placed.*", "posexplode(lasting) AS (age, bar)"
    ).selectExpr(
        *RUN_KEYS,
        "variant",
        "period",
        "bar.bar_date",
        "cash",
        "shares",
        "cash + shares * bar.close_price AS equity",
        "age = 0 AND buys IS TRUE AS bought",
        "age = 0 AND refused IS TRUE AS refused",
        "IF(age = 0 AND exit_rule IS NOT NULL, balance, NULL) AS net_profit",
    )
    return with_returns(equity_df, keys)


def with_returns(equity_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``daily_return`` and ``drawdown``, computed from each account's daily ``equity``."""
    series = Series(equity_df, keys, ["bar_date"])
    series = series.add(
        _previous=series.lag("equity"),
        _peak=f"max(equity) {series.over(CUMULATIVE_FRAME)}",
    )
    return with_columns(
        series.rows,
        daily_return=f"{safe_divide('equity', 'coalesce(_previous, equity)')} - 1",
        drawdown="(equity - _peak) / _peak",
    ).drop("_previous", "_peak")


def compute_account_totals(
    feed: DataFrame, strategies: Mapping[int, Strategy]
) -> DataFrame:
    """Compute the totals of each run's ``accounts`` without exploding to one row per bar."""

    def drawdown_transition(state: str) -> tuple[str, str]:
        peak = f"greatest({state}.peak, step)"
        return "true", DRAWDOWN_STATE.of(
            peak=peak, drawdown=f"least({state}.drawdown, (step - {peak}) / {peak})"
        )

    def count_orders(condition: str) -> str:
        return f"bigint(size(filter(orders, placed -> placed.fill_date IS NOT NULL AND {condition})))"

    # Equity is constant while a run is flat, so only the first flat bar needs to be valued.
    valuation_bars = "IF(held.placed.buys, held.lasting, slice(held.lasting, 1, 1))"
    equity = f"transform({valuation_bars}, bar -> held.placed.cash + held.placed.shares * bar.close_price)"
    runs = with_columns(
        _replay_orders(feed, strategies),
        equities=f"flatten(transform({HOLDINGS}, held -> {equity}))",
    )
    return runs.selectExpr(
        *RUN_KEYS,
        "variant",
        "equities[0] AS initial_capital",
        "element_at(equities, -1) AS final_value",
        f"{DRAWDOWN_STATE.last('equities', DRAWDOWN_STATE.of(), drawdown_transition)}.drawdown AS max_drawdown",
        f"{count_orders('placed.buys')} AS total_trades",
        f"{count_orders(f'placed.exit_rule IS NOT NULL AND placed.balance >= {BREAK_EVEN_THRESHOLD}')} AS winning_trades",
        f"{count_orders(f'placed.exit_rule IS NOT NULL AND placed.balance < {BREAK_EVEN_THRESHOLD}')} AS losing_trades",
        f"{count_orders('placed.refused')} AS refused_orders",
    )


def positions(feed: DataFrame, strategy: Strategy, recent_bars: int = 0) -> DataFrame:
    """Return each run's position after its latest bar: its closed trade count and its open trade, if any.

    Also returns a checkpoint for resuming the replay: the run is flat before ``resume_date``, having closed
    ``settled_trades`` trades. It stays valid as long as no data changes up to ``horizon``, the bar before the last
    ``recent_bars`` bars.
    """
    latest = with_columns(
        _replay_orders(feed, {0: strategy}),
        bar="element_at(bars, -1)",
        sales="filter(orders, placed -> placed.exit_rule IS NOT NULL)",
        entry="IF(element_at(orders, -1).buys, element_at(orders, -1), NULL)",
        horizon=f"element_at(bars, greatest(size(bars) - {recent_bars}, 1)).bar_date",
    )
    latest = with_columns(
        latest,
        last_settled="element_at(filter(orders, placed -> placed.bar_no = 0 OR placed.bar_date < horizon), -1)",
        settled_sales="filter(sales, placed -> placed.bar_date < horizon)",
    )
    return latest.selectExpr(
        *RUN_KEYS,
        "bar.bar_date AS last_date",
        "bar.close_price AS last_close",
        "bigint(size(sales)) AS closed_trades",
        f"{exit_reason('try_element_at(sales, -1).exit_rule')} AS last_exit_reason",
        "entry IS NOT NULL AS in_position",
        "entry.bar_date AS entry_date",
        "entry.close_price AS entry_close",
        "size(bars) - entry.bar_no AS bars_held",
        "(bar.close_price - entry.close_price) / entry.close_price AS open_return",
        "horizon",
        "IF(last_settled.buys, last_settled.bar_date, horizon) AS resume_date",
        "bigint(size(settled_sales)) AS settled_trades",
        f"{exit_reason('try_element_at(settled_sales, -1).exit_rule')} AS settled_exit_reason",
    )

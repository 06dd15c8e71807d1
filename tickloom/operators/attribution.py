"""Realized profit attribution across multiple aggregation levels."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.formulas import with_columns, month_start, aggregate_by
from tickloom.operators.replay import BREAK_EVEN_THRESHOLD, RUN_KEYS

# Maps each rollup level below the grand total to the grouping column it adds, from coarsest to finest.
ATTRIBUTION_LEVELS = {"model": "model_name", "sector": "sector", "ticker": "ticker"}


def attribute_profit(
    trades: DataFrame,
    ticker_attributes: DataFrame,
    levels: Mapping[str, str] = ATTRIBUTION_LEVELS,
) -> DataFrame:
    """Aggregate closed trades by ``level`` and ``sell_month``. A null month marks an all-time total.

    ``ticker_attributes`` must have at most one row per ticker, with columns such as sector. Columns finer than a
    row's level are null, so only ``level`` distinguishes an unknown sector from a subtotal. Trades are pre-aggregated
    by run and month, then rolled up to all levels in one aggregation.
    """
    agg_exprs = {
        "trades": "count(1)",
        "winning_trades": f"count_if(net_profit >= {BREAK_EVEN_THRESHOLD})",
        "commission": "sum(commission)",
        "net_profit": "sum(net_profit)",
    }
    closed_trades = with_columns(
        trades.filter("sell_date IS NOT NULL"), sell_month=month_start("sell_date")
    )
    monthly_totals = aggregate_by(
        closed_trades, [*RUN_KEYS, "sell_month"], **agg_exprs
    ).join(ticker_attributes, "ticker", "left")
    level_columns = [*levels.values()]
    grouping_sets = [
        [*level_columns[:depth], *period]
        for depth in range(len(level_columns) + 1)
        for period in (["sell_month"], [])
    ]
    level_cases = " ".join(
        f"WHEN grouping({column}) = 0 THEN '{name}'"
        for name, column in reversed(levels.items())
    )
    totals = monthly_totals.groupingSets(
        grouping_sets, *level_columns, "sell_month"
    ).agg(
        F.expr(f"CASE {level_cases} ELSE 'total' END AS level"),
        F.count_distinct("ticker").alias("tickers"),
        *(F.sum(name).alias(name) for name in agg_exprs),
    )
    return totals.select(
        "level", *level_columns, "sell_month", "trades", "tickers", *list(agg_exprs)[1:]
    )

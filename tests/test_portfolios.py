"""Test stateful strategies and the shared account against reference loops, and attribution against known values."""

from collections import defaultdict
from dataclasses import replace

import pyarrow as pa
import pytest

from tests.support import (
    assert_tables_equal,
    make_daily_bars,
    day,
    write_input_file,
    run_sql_spec,
)
from tickloom.functions.arrow import create_local_df
from tickloom.operators import shared_cash
from tickloom.operators.attribution import attribute_profit
from tickloom.operators.stateful import StatefulStrategy
from tickloom.operators.strategy import Strategy
from tickloom.plans import inputs, portfolios
from tickloom.sources.results import load_result


def group_bars_by(data_dir, *keys):
    groups = defaultdict(list)
    for bar in run_sql_spec(data_dir, "run_bars").sort_by("bar_date").to_pylist():
        groups[tuple(map(bar.get, keys))].append(bar)
    return groups


def is_entry_signal(bar):
    return bar["prediction"] == 1 and (bar["prediction_proba"] or 0) >= 0.6


def ends(bar, entry_close, bars_held):
    return (
        not entry_close * 0.95 < bar["close_price"] < entry_close * 1.1
        or bar["prediction"] == 0
        or bars_held >= 20
    )


def reference_equity_curve(bars, strategy):
    cash = 10_000
    shares = 0
    order = 0
    loss_streak = 0
    cooldown = 0
    for bar in bars:
        close = bar["close_price"]
        cash = cash - (order + abs(order) * 0.001) * bar["open_price"]
        shares = shares + order
        order = 0
        yield bar["bar_date"], cash + shares * close
        if not shares:
            if is_entry_signal(bar) and cooldown <= 0:
                order = 0.02 * cash / close
                entry_close = close
                peak = close
                bars_held = 0
            cooldown -= 1
            continue
        peak, bars_held = max(peak, close), bars_held + 1
        if (
            close <= 0.95 * peak
            if strategy == "trailing_stop"
            else ends(bar, entry_close, bars_held)
        ):
            order = -shares
            loss_streak = loss_streak + 1 if close < entry_close else 0
            cooldown = loss_streak * (strategy == "loss_pause")


def reference_account(bars_by_date, max_positions, cash, commission):
    last_dates = {bar["ticker"]: date for date, bars in bars_by_date for bar in bars}
    orders = {}
    shares = defaultdict(float)
    closes = {}
    trades = {}
    peak = cash
    for date, bars in bars_by_date:
        for bar in bars:
            ticker, order = bar["ticker"], orders.pop(bar["ticker"], None)
            if order:
                cash -= order[0] * bar["open_price"] * (1 + order[1] * commission)
                shares[ticker] += order[0]
            closes[ticker] = bar["close_price"]
        held_tickers = {ticker for ticker in trades if last_dates[ticker] >= date}
        signals = [
            bar
            for bar in bars
            if is_entry_signal(bar) and bar["ticker"] not in held_tickers
        ]
        entries = sorted(
            signals, key=lambda bar: (-bar["prediction_proba"], bar["ticker"])
        )[: max_positions - len(held_tickers)]
        for bar in (bar for bar in bars if bar["ticker"] in held_tickers):
            trades[bar["ticker"]][1] += 1
            if ends(bar, *trades[bar["ticker"]]):
                orders[bar["ticker"]] = -shares[bar["ticker"]], -1
                del trades[bar["ticker"]]
        for bar in entries:
            trades[bar["ticker"]] = [bar["close_price"], 0]
            orders[bar["ticker"]] = 0.02 * cash / bar["close_price"], 1
        equity = cash + sum(
            quantity * closes[ticker] for ticker, quantity in shares.items()
        )
        peak = max(peak, equity)
        yield date, len(held_tickers) + len(entries), len(entries), len(signals) - len(
            entries
        ), cash, equity, equity / peak - 1


def to_arrow_like(actual, rows):
    return pa.Table.from_pylist(
        [dict(zip(actual.column_names, row, strict=True)) for row in rows],
        actual.schema,
    )


def test_default_strategies_match_reference_implementation(spark, odd_dir, tmp_path):
    summary = portfolios.stateful_strategy_backtest(
        spark, odd_dir, output_dir=str(tmp_path)
    )
    daily_equity = load_result(spark, str(tmp_path), "daily_returns")
    daily_equity = daily_equity.select(
        *summary.columns[:3], "bar_date", "equity"
    ).toArrow()
    runs = group_bars_by(odd_dir, "model_name", "ticker")
    strategy_names = ("trailing_stop", "loss_pause")
    expected = [
        (*run, name, *value)
        for run in runs
        for name in strategy_names
        for value in reference_equity_curve(runs[run], name)
    ]
    assert_tables_equal(
        daily_equity, to_arrow_like(daily_equity, expected), tolerance=1e-12
    )
    assert summary.count() == 2 * len(runs)


def test_loss_cooldown_without_exit_updates_matches_standard_strategy(spark, odd_dir):
    strategies = {"plain": replace(portfolios.LOSS_COOLDOWN, on_exit={})}
    results = portfolios.stateful_strategy_backtest(spark, odd_dir, strategies).drop(
        "strategy"
    )
    assert_tables_equal(
        results,
        run_sql_spec(odd_dir, "backtest_summary").drop_columns("initial_capital"),
    )


def test_custom_strategy_can_read_bar_cash_position_and_state(spark, tmp_path):
    closes = [10.0, 10, 20, 20, 20, 10, 10, 10, 10]
    volumes = [1, 0, 0, 1, 0, 0, 1, 1, 1]
    write_input_file(
        tmp_path, "daily_bars", make_daily_bars("A", closes, volume=volumes)
    )
    data_dir = write_input_file(
        tmp_path,
        "signal_feed",
        [dict(row_id=0, model_name="m", ticker="A", bar_date=day(0))],
    )
    doubling_strategy = {
        "enter_when": "bar.volume > 0 AND account.cash >= setting.floor",
        "exit_when": "account.bars_held = 2 AND account.shares > 0",
        "stake": "memory.stake",
        "settings": {"floor": 100},
        "memory": {"stake": 0.25},
        "on_entry": {"stake": "2 * memory.stake"},
        "initial_capital": 100,
        "commission": 0,
    }
    # The first position (25% of 100) doubles and the second (50% of 125) halves, leaving 93.75, below the entry floor.
    (result,) = portfolios.stateful_strategy_backtest(
        spark, data_dir, {"it's mine": doubling_strategy}
    ).collect()
    assert result[2:] == ("it's mine", 93.75, -0.0625, -0.25, 2, 1, 1, 0.5)
    with pytest.raises(ValueError, match="memory has no peak"):
        StatefulStrategy("true", "true", on_bar={"peak": "1"})


@pytest.mark.parametrize(
    ("tables", "limits"), [("odd_dir", [1, 2, 50]), ("larger_sample_dir", [3, 10])]
)
def test_shared_account_matches_reference_implementation(
    request, spark, tables, limits
):
    data_dir = request.getfixturevalue(tables)
    strategy = Strategy(initial_capital=500, commission=0.004)
    accounts = portfolios.shared_cash_backtest(
        spark, data_dir, limits, strategy
    ).toArrow()
    by_model = defaultdict(list)
    for (model, date), bars in group_bars_by(
        data_dir, "model_name", "bar_date"
    ).items():
        by_model[model].append((date, bars))
    expected = [
        (m, n, *row)
        for m in by_model
        for n in limits
        for row in reference_account(by_model[m], n, 500, 0.004)
    ]
    assert_tables_equal(accounts, to_arrow_like(accounts, expected))
    assert accounts["skipped_entries"].to_numpy().sum() > 100


def test_candidate_signals_per_date_are_capped_at_position_limit(spark, odd_dir):
    bars = shared_cash.signal_bars(
        inputs.load_external_prediction_feed(spark, odd_dir), Strategy()
    )
    candidate_counts = (
        shared_cash._select_candidate_signals(bars, Strategy(), 2)
        .groupBy("model_name", "entry_date")
        .count()
    )
    assert candidate_counts.toArrow()["count"].to_numpy().max() == 2
    assert (
        bars.filter("enters")
        .groupBy("model_name", "bar_date")
        .count()
        .toArrow()["count"]
        .to_numpy()
        .max()
        > 2
    )


def test_null_sector_is_distinct_from_subtotal(spark):
    trade_rows = [
        ("A", day(3), 5.0),
        ("A", day(40), -2.0),
        ("B", day(4), 0.0),
        ("C", day(5), 1.0),
        ("C", None, None),
    ]
    trades = create_local_df(
        spark, trade_rows, "ticker string, sell_date date, net_profit double"
    )
    sectors = create_local_df(
        spark, [("A", None), ("C", "n/a")], "ticker string, sector string"
    )
    rows = attribute_profit(
        trades.selectExpr("*", "'m' AS model_name", "0.5D AS commission"), sectors
    ).collect()
    metrics = {row[:5]: row[5:] for row in rows}
    assert len(rows) == len(metrics) == 3 + 3 + 5 + 7
    assert (
        metrics["model", "m", None, None, None]
        == metrics["total", None, None, None, None]
        == (4, 3, 3, 2, 4)
    )
    assert metrics["sector", "m", None, None, None] == (3, 2, 2, 1.5, 3)
    assert metrics["sector", "m", None, None, day(0)] == (2, 2, 2, 1, 5)
    assert metrics["ticker", "m", "n/a", "C", None] == (1, 1, 1, 0.5, 1)

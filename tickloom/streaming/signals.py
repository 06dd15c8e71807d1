"""Streaming jobs over daily bars, external predictions and account equity marks."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.formulas import with_columns, month_start, number, aggregate_by
from tickloom.operators import backtest, evaluation, replay, risk
from tickloom.operators.backtest import PREDICTION_KEYS, RUN_KEYS
from tickloom.operators.bars import filter_tradable
from tickloom.operators.strategy import Strategy
from tickloom.plans import inputs
from tickloom.session import run_concurrently
from tickloom.sources.store import Store, by_bucket, by_months
from tickloom.sources.tables import PRICES, stream_table
from tickloom.sources.workspace import (
    materialize,
    resolve_output_folder,
    create_scoped_folder,
)
from tickloom.streaming.runner import Pace, run_batches

BAR_KEYS = ["ticker", "bar_date"]
BAR_SCHEMA = f"ticker string, bar_date date, row_id bigint, {PRICES}, volume bigint"
PREDICTION_SCHEMA = (
    "model_name string, ticker string, bar_date date, row_id bigint, prediction int"
)
DATE_PARTITIONING = by_months("bar_date")
# Allowed lateness in bars: rows for a ticker's most recent bars, such as predictions that follow a bar, are not late.
RECENT_BARS = 40


def _stream_bars_and_predictions(
    spark: SparkSession,
    data_dir: str,
    output: str,
    pace: Pace,
    refresh: Callable[[DataFrame, Store, Store], None],
) -> None:
    """Upsert both streams into tables, keeping the first record per key.

    ``refresh`` is then called with each micro-batch and the two tables.
    """
    partition = [by_bucket(spark, "ticker"), DATE_PARTITIONING]
    schema = f"{PREDICTION_SCHEMA}, prediction_proba double"
    bars = Store(spark, f"{output}/bars", BAR_SCHEMA, partition, clock="bar_date")
    predictions = Store(
        spark, f"{output}/predictions", schema, partition, clock="bar_date"
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        # Materialize the batch: it is read several times, and its task count can only be bounded once its size is known.
        batch_df = materialize(batch_df.drop("loaded_at", "scored_at"))
        upsert_bars = partial(
            bars.upsert, batch_df.filter("is_bar"), BAR_KEYS, "row_id"
        )
        upsert_predictions = partial(
            predictions.upsert, batch_df.filter("NOT is_bar"), PREDICTION_KEYS, "row_id"
        )
        run_concurrently(spark, [upsert_bars, upsert_predictions])
        refresh(batch_df, bars, predictions)

    new_bars = with_columns(
        stream_table(spark, data_dir, "daily_bars", pace.files_per_batch), is_bar="true"
    )
    new_predictions = with_columns(
        stream_table(spark, data_dir, "signal_feed", pace.files_per_batch),
        is_bar="false",
    )
    run_batches(
        new_bars.unionByName(new_predictions, allowMissingColumns=True),
        process_batch,
        output,
        pace,
    )


def find_entry_candidates(
    bars: DataFrame, predictions: DataFrame, rules: Strategy
) -> DataFrame:
    """Return predictions that meet the entry condition on a tradable bar, with their stop and target prices."""
    stop = number(rules.stop_level)
    target = number(rules.target_level)
    candidates = predictions.join(filter_tradable(bars), BAR_KEYS).filter(
        rules.entry_formula
    )
    level_exprs = [
        f"close_price * {stop} AS stop_price",
        f"close_price * {target} AS target_price",
    ]
    return candidates.selectExpr(
        *RUN_KEYS, "bar_date", "prediction_proba", "close_price", *level_exprs
    )


def stream_entry_signals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
    rules: Strategy = Strategy(),
) -> DataFrame:
    """Join live predictions with live bars, in either arrival order, and update the entry ``candidates`` table."""
    output = resolve_output_folder(spark, output_dir, "stream_entry_signals")
    schema = """model_name string, ticker string, bar_date date, prediction_proba double, close_price double,
        stop_price double, target_price double"""
    candidates = Store(spark, f"{output}/candidates", schema, DATE_PARTITIONING)

    def refresh_candidates(
        batch_df: DataFrame, bars: Store, predictions: Store
    ) -> None:
        affected_keys = batch_df.select(*BAR_KEYS).distinct()
        affected_bars = bars.read_near(affected_keys).join(
            affected_keys, BAR_KEYS, "semi"
        )
        candidates.replace(
            affected_keys,
            find_entry_candidates(
                affected_bars, predictions.read_near(affected_keys), rules
            ),
        )

    _stream_bars_and_predictions(spark, data_dir, output, pace, refresh_candidates)
    return candidates.read()


def _find_resume_points(
    batch_df: DataFrame, checkpoints: Store, rules: Strategy
) -> DataFrame:
    """Return every run for the batch's tickers, with its ``resume_date`` and the trade state settled before that date.

    A null ``resume_date`` means the run is replayed from the start.
    """
    earliest_dates = aggregate_by(batch_df, ["ticker"], earliest="min(bar_date)")
    saved_runs = checkpoints.read_near(earliest_dates)
    tickers = earliest_dates.join(
        aggregate_by(saved_runs, ["ticker"], latest_horizon="max(horizon)"),
        "ticker",
        "left",
    )
    runs = saved_runs.join(
        batch_df.filter("NOT is_bar").select(*RUN_KEYS).distinct(), RUN_KEYS, "full"
    ).join(tickers, "ticker")
    can_resume = f"earliest > latest_horizon AND {not rules.depends_on_history}"
    return runs.selectExpr(
        *RUN_KEYS,
        f"IF({can_resume}, coalesce(resume_date, latest_horizon), NULL) AS resume_date",
        f"IF({can_resume}, coalesce(settled_trades, 0), 0) AS earlier_trades",
        f"IF({can_resume}, settled_exit_reason, NULL) AS earlier_exit_reason",
    )


def stream_open_positions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
    rules: Strategy = Strategy(),
) -> DataFrame:
    """Maintain each model's live position per ticker in ``positions``.

    Each run resumes from its row in ``checkpoints``, so a batch reads only recent months for the affected tickers.
    A ticker is fully replayed only if a row predates its last ``RECENT_BARS`` bars or the rules depend on its history.
    """
    output = resolve_output_folder(spark, output_dir, "stream_open_positions")
    schema = """model_name string, ticker string, last_date date, last_close double, closed_trades bigint,
        last_exit_reason string, in_position boolean, entry_date date, entry_close double, bars_held int,
        open_return double"""
    positions = Store(spark, f"{output}/positions", schema, by_bucket(spark, "ticker"))
    schema = """model_name string, ticker string, horizon date, resume_date date, settled_trades bigint,
        settled_exit_reason string"""
    checkpoints = Store(
        spark, f"{output}/checkpoints", schema, by_bucket(spark, "ticker")
    )

    def refresh_positions(batch_df: DataFrame, bars: Store, predictions: Store) -> None:
        runs = materialize(_find_resume_points(batch_df, checkpoints, rules))
        start_dates = aggregate_by(runs, ["ticker"], start="min(resume_date)")
        source_dfs = (
            table.read_onward(with_columns(start_dates, bar_date="start")).drop(
                "row_id"
            )
            for table in (bars, predictions)
        )
        history = (
            df.join(start_dates, "ticker")
            .filter("(bar_date < start) IS NOT TRUE")
            .drop("start")
            for df in source_dfs
        )
        feed = backtest.build_prediction_feed(
            *history, runs.select(*RUN_KEYS, "resume_date")
        )
        replayed = replay.positions(
            feed.filter("(bar_date < resume_date) IS NOT TRUE"), rules, RECENT_BARS
        )
        updated_state = with_columns(
            runs.drop("resume_date").join(replayed, RUN_KEYS, "left"),
            **{
                name: f"earlier_trades + {name}"
                for name in ("closed_trades", "settled_trades")
            },
            **{
                name: f"coalesce({name}, earlier_exit_reason)"
                for name in ("last_exit_reason", "settled_exit_reason")
            },
        )
        updated_state = materialize(updated_state)
        tickers = start_dates.select("ticker")
        positions.replace(tickers, updated_state.filter("last_date IS NOT NULL"))
        checkpoints.replace(tickers, updated_state)

    _stream_bars_and_predictions(spark, data_dir, output, pace, refresh_positions)
    return positions.read()


def stream_model_accuracy(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Update each external model's monthly ``accuracy`` as its predictions arrive, to detect model decay.

    Labels come from a snapshot of the bars taken at job start. Unlabeled predictions are retained, and are scored once
    their month is recomputed with a label available.
    """
    output = resolve_output_folder(spark, output_dir, "stream_model_accuracy")
    labels = Store(
        spark,
        create_scoped_folder(spark),
        "ticker string, bar_date date, label int",
        DATE_PARTITIONING,
    )
    labels.append(evaluation.next_day_labels(inputs.daily_bars(spark, data_dir)))
    predictions = Store(
        spark, f"{output}/predictions", PREDICTION_SCHEMA, DATE_PARTITIONING
    )
    schema = "model_name string, month_start date, scored bigint, correct bigint, predicted_up bigint, accuracy double"
    accuracy = Store(spark, f"{output}/accuracy", schema, "year(month_start)")

    def process_batch(batch_df: DataFrame, _: int) -> None:
        predictions.upsert(batch_df, PREDICTION_KEYS, "row_id")
        affected_months = batch_df.selectExpr(
            f"{month_start('bar_date')} AS month_start"
        ).distinct()
        stored_predictions = with_columns(
            predictions.read_near(batch_df), month_start=month_start("bar_date")
        )
        monthly_metrics = aggregate_by(
            evaluation.label_predictions(
                stored_predictions, labels.read_near(batch_df)
            ),
            ["model_name", "month_start"],
            scored="count(1)",
            correct="count_if(prediction = label)",
            predicted_up="count_if(prediction = 1)",
            accuracy=evaluation.ACCURACY,
        )
        accuracy.replace(
            affected_months, monthly_metrics.join(affected_months, "month_start")
        )

    run_batches(
        stream_table(spark, data_dir, "signal_feed", pace.files_per_batch),
        process_batch,
        output,
        pace,
    )
    return accuracy.read()


def stream_drawdown_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain each account's current and maximum drawdown in ``accounts``, applying late marks in date order.

    Each account resumes from its stored state. Its history is read from ``marks`` only for a late or duplicate mark.
    """
    output = resolve_output_folder(spark, output_dir, "stream_drawdown_monitor")
    schema = """account_id bigint, n_marks bigint, last_date date, last_equity double, peak_equity double,
        current_drawdown double, max_drawdown double"""
    by_account = by_bucket(spark, "account_id")
    keys = ["account_id", "mark_date"]
    accounts = Store(spark, f"{output}/accounts", schema, by_account)
    schema = "account_id bigint, mark_date date, equity double"
    marks = Store(
        spark,
        f"{output}/marks",
        schema,
        [by_account, by_months("mark_date", 12)],
        clock="mark_date",
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        # Adding zero normalizes -0.0 to 0.0, so both count as the same mark.
        batch_df = materialize(
            aggregate_by(
                batch_df.filter("equity IS NOT NULL"), keys, equity="min(equity + 0D)"
            )
        )
        marks.upsert(batch_df, keys, "equity")
        affected_accounts = aggregate_by(
            batch_df, ["account_id"], earliest="min(mark_date)"
        )
        to_resume = materialize(
            accounts.read_near(affected_accounts)
            .join(affected_accounts, "account_id")
            .filter("last_date < earliest")
        )
        to_replay = affected_accounts.join(to_resume, "account_id", "anti")
        history = marks.read_onward(
            with_columns(to_replay, mark_date="date(NULL)")
        ).join(to_replay, "account_id", "semi")
        # Seed each resumed account with one synthetic mark at its peak equity in place of its full history.
        peaks = to_resume.selectExpr(
            "account_id", "last_date AS mark_date", "peak_equity AS equity"
        )
        drawdowns = risk.equity_drawdowns(
            history.union(peaks).union(batch_df.join(to_resume, "account_id", "semi"))
        )
        previous_state = to_resume.selectExpr(
            "account_id",
            "n_marks - 1 AS earlier_marks",
            "max_drawdown AS earlier_drawdown",
        )
        updated_state = with_columns(
            drawdowns.join(previous_state, "account_id", "left"),
            n_marks="n_marks + coalesce(earlier_marks, 0)",
            last_date="latest.mark_date",
            last_equity="latest.equity",
            peak_equity="latest.peak",
            current_drawdown="latest.drawdown",
            max_drawdown="least(deepest.drawdown, earlier_drawdown)",
        )
        accounts.replace(affected_accounts.select("account_id"), updated_state)

    run_batches(
        stream_table(spark, data_dir, "account_equity", pace.files_per_batch),
        process_batch,
        output,
        pace,
    )
    return accounts.read()

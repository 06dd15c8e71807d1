"""Small synthetic input tables covering the data quality issues and edge cases that the jobs must handle."""

from __future__ import annotations

import datetime as dt
import math
import random
from functools import cache

import pyarrow as pa

from tests.support import as_table, day, minute_timestamp

MISSING_VALUES = [None, None, math.nan, math.inf, -math.inf]
PRICE_COLUMNS = ["open_price", "high_price", "low_price", "close_price"]


def _generate_bars(
    chance: random.Random, count: int, start=50.0, swing=0.03, faults=0.02
) -> list[dict]:
    bars, close = [], start
    for _ in range(count):
        open_price = close * math.exp(chance.gauss(0, swing / 2))
        close = round(close * math.exp(chance.gauss(0, swing)), 2)
        prices = [
            open_price,
            max(open_price, close) * 1.01,
            min(open_price, close) * 0.99,
            close,
        ]
        bar = dict(
            zip(PRICE_COLUMNS, prices),
            adj_close=close * 0.9,
            volume=chance.randint(1, 50) * 100,
        )
        for column in bar:
            if chance.random() < faults:
                bar[column] = (
                    None
                    if column == "volume"
                    else chance.choice([*MISSING_VALUES, 0.0, -1.0, close * 3])
                )
        bars.append(bar)
    return bars


def _daily_bars(chance: random.Random) -> list[dict]:
    bars_by_ticker = {
        "LONG": _generate_bars(chance, 420),
        "^ODD=.X é": _generate_bars(chance, 300, start=9_800, swing=0.01),
        "NO_ADJ": [bar | {"adj_close": None} for bar in _generate_bars(chance, 280)],
        "FROZEN": [
            bar | {"close_price": 7.1, "adj_close": 7.1}
            for bar in _generate_bars(chance, 275, start=7.1, swing=0)
        ],
        "GAPS": [
            {} if i < 5 or 260 < i < 280 or i > 290 else bar
            for i, bar in enumerate(_generate_bars(chance, 295))
        ],
        "THIN": [
            bar | {"volume": chance.choice([0, -100, 100])}
            for bar in _generate_bars(chance, 40)
        ],
        "BLANK": [{}] * 3,
        "long": _generate_bars(chance, 1, faults=0),
        "": _generate_bars(chance, 2, faults=0),
    }
    rows = []
    for ticker, bars in bars_by_ticker.items():
        for index, bar in enumerate(bars):
            revisions = (
                [bar | {"close_price": 33.0}, bar] if chance.random() < 0.04 else []
            )
            for version in [bar, *revisions]:
                load_date = day(
                    index + (chance.randint(1, 200) if chance.random() < 0.05 else 0)
                )
                rows.append(
                    version
                    | {
                        "ticker": ticker,
                        "bar_date": day(index),
                        "loaded_at": _evening_timestamp(load_date),
                    }
                )
    return _assign_ids_by_arrival(rows, "loaded_at", "row_id")


def _intraday_bars(chance: random.Random) -> list[dict]:
    rising_bars = [
        dict.fromkeys(PRICE_COLUMNS, 10 + index / 1000 + chance.random() / 2000)
        | {"volume": 5}
        for index in range(400)
    ]
    gold_bars = _generate_bars(chance, 1500, start=900, swing=0.02)
    bars_by_ticker = {
        "GOLD=X": [
            bar | {"high_price": None} if 500 < index < 900 else bar
            for index, bar in enumerate(gold_bars)
        ],
        "RISING": rising_bars,
        "LATE_START": [{}] * 300 + _generate_bars(chance, 40) + [{}] * 200,
        "FLAT": [dict.fromkeys(PRICE_COLUMNS, 3.3) | {"volume": 0}] * 60,
        "ONE": _generate_bars(chance, 1, faults=0),
    }
    rows = []
    for ticker, bars in bars_by_ticker.items():
        for index, bar in enumerate(bars):
            # From index 600 onward, a ticker's bars form a single burst, less than a millisecond apart.
            offset = min(index, 600) * 7 + max(index - 600, 0) / 100_000
            corrections = _generate_bars(
                chance, 150 if index == 700 else int(chance.random() < 0.03), faults=0.4
            )
            for version in [bar, *corrections]:
                delay = chance.uniform(0, 4000) if chance.random() < 0.03 else 1
                rows.append(
                    version
                    | {
                        "ticker": ticker,
                        "ts": minute_timestamp(offset),
                        "sent_at": minute_timestamp(offset + delay),
                    }
                )
    rows = _assign_ids_by_arrival(rows, "sent_at", "msg_id")
    return rows + chance.sample(rows, 60) + [rows[9]] * 200


def _signal_feed(chance: random.Random) -> list[dict]:
    rows = []
    for model, hold_probability in {
        "model_a": 0.6,
        "model_b": 0.97,
        "Model_A": 0.8,
    }.items():
        for ticker in [
            "LONG",
            "^ODD=.X é",
            "NO_ADJ",
            "FROZEN",
            "GAPS",
            "THIN",
            "BLANK",
            "long",
            "NO_BARS",
        ]:
            side = 1
            for index in sorted(
                chance.choices(range(-2, 425), k=600 if model != "Model_A" else 20)
            ):
                side = side if chance.random() < hold_probability else 1 - side
                rows.append(
                    {
                        "model_name": model,
                        "ticker": ticker,
                        "bar_date": day(index),
                        "prediction": (
                            side
                            if chance.random() < 0.95
                            else chance.choice([None, -1])
                        ),
                        "prediction_proba": chance.choice(
                            [0.59, 0.6, 0.6, 0.9] * 8 + MISSING_VALUES
                        ),
                        "scored_at": _evening_timestamp(
                            day(index + chance.randint(0, 30))
                        ),
                    }
                )
    return _assign_ids_by_arrival(rows, "scored_at", "row_id")


def _strategy_returns(chance: random.Random) -> list[dict]:
    def sample_returns(count: int) -> list[float | None]:
        return [
            (
                round(chance.gauss(0.001, 0.02), 3)
                if chance.random() < 0.97
                else chance.choice(MISSING_VALUES)
            )
            for _ in range(count)
        ]

    series = [
        sample_returns(400),
        sample_returns(20) + [0.0] * 270,
        sample_returns(30) + [None] * 500 + sample_returns(30),
        [0.001] * 260,
        [0.01, 0.02, 0.0, 0.03, 0.01],
        [0.1, -1.0, 0.2],
        [-1.0, 0.5],
        [0.1, -1.5, 0.2, 0.1],
        [0.02, -0.01, 0.03],
        [index / 1000 for index in range(-30, 31)],
        [-0.01],
        [None, math.nan],
    ]
    rows = [
        {
            "series_id": 2**62 + series_index,
            "ret_date": day(index + 40 * (series_index - 1)),
            "ret": value,
        }
        for series_index, values in enumerate(series)
        for index, value in enumerate(values)
    ]
    return rows + chance.sample(rows, 80)


def _factor_returns(chance: random.Random) -> list[dict]:
    edge_case_returns = {5: None, 6: math.nan, 30: -1.0, 85: -1.4}
    return [
        {
            "factor": factor,
            "ret_date": day(index),
            "ret": edge_case_returns.get(index, chance.gauss(0, 0.01)),
        }
        for factor, days in {
            "market": range(330),
            "gold": range(0, 500, 3),
            "Market": range(9),
        }.items()
        for index in days
        if index % 7 != 3
    ]


def _account_equity(chance: random.Random) -> list[dict]:
    equity_curves = [
        [100, 110, 105, 95, 90, 100, 120],
        [0, 0, 0],
        [0, 0, 50, None, 25, math.inf, -10],
        [-5, -8, -2],
        [None],
        [chance.uniform(50, 150) for _ in range(200)],
    ]
    rows = [
        {
            "account_id": 2**40 + account_index,
            "mark_date": day(index * 3),
            "equity": value,
        }
        for account_index, values in enumerate(equity_curves)
        for index, value in enumerate(values)
    ]
    return rows + chance.sample(rows, 30)


def _training_rows(chance: random.Random) -> list[dict]:
    rows = []
    for ticker, count in {
        "BIG": 900,
        "MID": 310,
        "FOUR": 4,
        "THREE": 3,
        "ONE": 1,
    }.items():
        for _ in range(count):
            values = [chance.gauss(0, 1) for _ in range(7)] + [
                1e6 + chance.gauss(0, 50),
                chance.randint(0, 1),
                0.5,
            ]
            label = (
                int(values[0] - values[1] * 0.8 + chance.gauss(0, 0.5) > 0)
                if chance.random() < 0.98
                else None
            )
            values = [
                value if chance.random() < 0.995 else chance.choice(MISSING_VALUES)
                for value in values
            ]
            features = {f"feature_{index}": value for index, value in enumerate(values)}
            key_fields = {
                "sample_id": 2**45 + 8 * len(rows),
                "ticker": ticker,
                "bar_date": day(chance.randint(0, 200)),
            }
            rows.append(key_fields | features | {"label": label})
    return rows


def _ticker_lists(_: random.Random) -> list[dict]:
    tickers = [
        "GAPS",
        None,
        "LONG",
        "LONG",
        " LONG",
        "long",
        "NO_BARS",
        "NO_ADJ",
        "^ODD=.X é",
        "FROZEN",
    ]
    return [
        {"entry_id": 100 * list_index + index, "list_name": name, "ticker": ticker}
        for list_index, name in enumerate(["core", "exchange", "Core"])
        for index, ticker in enumerate(tickers)
    ]


def _evening_timestamp(date: dt.date) -> dt.datetime:
    return dt.datetime.combine(date, dt.time(18))


def _assign_ids_by_arrival(
    rows: list[dict], timestamp_col: str, id_col: str
) -> list[dict]:
    return [
        row | {id_col: 2**50 + 3 * index}
        for index, row in enumerate(sorted(rows, key=lambda row: row[timestamp_col]))
    ]


@cache
def build(seed: int = 7) -> dict[str, pa.Table]:
    """Return the tables with rows in random order, keyed by generator function name without the leading underscore."""
    generators = [
        _daily_bars,
        _intraday_bars,
        _signal_feed,
        _strategy_returns,
        _factor_returns,
        _account_equity,
        _training_rows,
        _ticker_lists,
    ]
    tables = {}
    for generate_rows in generators:
        chance = random.Random(seed)
        name = generate_rows.__name__.lstrip("_")
        rows = generate_rows(chance)
        tables[name] = as_table(name, chance.sample(rows, len(rows)))
    return tables

import csv
import datetime as dt
import logging
import re

import pytest

from tests.support import (
    assert_tables_equal,
    make_daily_bars,
    day,
    write_input_file,
    sql,
)
from tickloom.plans import loading
from tickloom.sources.csv_files import read_csv
from tickloom.sources.results import (
    load_per_ticker,
    load_result,
    get_next_version_path,
    save_result,
)

HEADER = "Date,Open,High,Low,Close,Volume\n"
# Synthetic test files; some are intentionally malformed.
BAR_FILES = {
    "^A=X b.csv": '\ufeffVOLUME,"Date",close,low,high,open,Note,Open\r\n1200.0,3/8/2019,4,3,2,1,"a, ""b""",9\r\n\r\n'
    ',2019-03-09 00:00:00-05:00,null,NaN,N/A,"-1.5e2",,x\r\n',
    "BAD.csv": f"{HEADER}2019-02-30,1,1,1,1,1\n2019-01-01,#ERR,1,1,1,1\n2019-01-01,1,1\n{HEADER}2019-01-02, 1,1,1,1,1",
    "NO_VOLUME.csv": "Date,Open,High,Low,Close\n2019-01-01,1,1,1,1\n",
    "LEFTOVER.csv.tmp": HEADER + "2019-01-01,1,1,1,1,1\n",
    "HEADER_ONLY.csv": HEADER,
    "EMPTY.csv": "",
}


def write_files(tmp_path, files):
    input_dir = tmp_path / "files"
    input_dir.mkdir()
    for name, content in files.items():
        (input_dir / name).write_bytes(content.encode())
    return str(input_dir)


def read_packed_files(data_dir, table):
    for file in sql(data_dir, f"FROM {table}").to_pylist():
        yield file["file_name"], re.split(
            "\r?\n", (file["content"] or "").removeprefix("\ufeff")
        )


def fields(line):
    return next(csv.reader([line]))


def to_date(text):
    return dt.datetime.strptime(text, "%m/%d/%Y" if "/" in text else "%Y-%m-%d").date()


def collect_sorted_rows(df):
    return sorted(map(tuple, df.collect()))


def test_ingests_valid_rows_and_quarantines_invalid_input_with_reason(spark, tmp_path):
    output_dir = str(tmp_path / "output")
    bars = loading.ingest_bar_files(
        spark, "", write_files(tmp_path, BAR_FILES), output_dir
    )
    assert collect_sorted_rows(bars) == [
        ("^A=X b", 2, dt.date(2019, 3, 8), 1, 2, 3, 4, None, 1200),
        ("^A=X b", 4, dt.date(2019, 3, 9), -150, None, None, None, None, None),
    ]
    assert collect_sorted_rows(
        load_result(spark, output_dir, "quarantine").drop("line")
    ) == [
        ("BAD.csv", 2, "missing or invalid date"),
        ("BAD.csv", 3, "not a number: open_price"),
        ("BAD.csv", 4, "field count differs from the header"),
        ("BAD.csv", 5, "missing or invalid date"),
        ("BAD.csv", 6, "not a number: open_price"),
        ("EMPTY.csv", 1, "header lacks date,open,high,low,close,volume"),
        ("LEFTOVER.csv.tmp", 1, "not a .csv file"),
        ("NO_VOLUME.csv", 1, "header lacks volume"),
    ]


def test_bar_file_ingestion_matches_reference_parser(spark, larger_sample_dir):
    expected_bars = []
    expected_checks = []
    ohlcv_columns = ["open", "high", "low", "close", "volume"]
    for name, lines in read_packed_files(larger_sample_dir, "bar_files"):
        header, num_data_lines = fields(lines[0].lower()), sum(map(bool, lines[1:]))
        missing = ",".join(column for column in ohlcv_columns if column not in header)
        is_valid = not missing and num_data_lines > 0
        expected_checks.append(
            (
                name,
                missing,
                "date" in header,
                "adj close" in header,
                num_data_lines,
                is_valid,
            )
        )
        if missing or "date" not in header or not name.endswith(".csv"):
            continue
        for line_no, line in enumerate(lines, start=1):
            try:
                record = dict(zip(header, fields(line), strict=True))
                raw_values = [
                    record.get(column, "")
                    for column in (*ohlcv_columns[:4], "adj close", "volume")
                ]
                values = [
                    None if text in ("", "null", "NaN", "N/A") else float(text)
                    for text in raw_values
                ]
                expected_bars.append(
                    (name[:-4], line_no, to_date(record["date"].split(" ")[0]), *values)
                )
            except ValueError:
                continue
    assert collect_sorted_rows(
        loading.ingest_bar_files(spark, larger_sample_dir)
    ) == sorted(expected_bars)
    assert collect_sorted_rows(
        loading.check_bar_file_columns(spark, larger_sample_dir)
    ) == sorted(expected_checks)


def test_ticker_lists_match_reference_parser(spark, larger_sample_dir):
    expected = []
    for name, lines in read_packed_files(larger_sample_dir, "list_files"):
        reader = csv.DictReader(filter(None, lines))
        for position, record in enumerate(reader, start=1):
            column = next(
                column
                for column in ("Ticker", "Symbol", reader.fieldnames[0])
                if column in record
            )
            expected.append((name, position, column, record[column] or None))
    assert collect_sorted_rows(
        loading.load_ticker_lists(spark, larger_sample_dir)
    ) == sorted(expected)


def test_parses_each_ticker_list_using_its_own_header(spark, tmp_path):
    long_name = "x, " * 20_000
    files = {
        "a": f'\nSymbol,Name,Ticker\nS,"{long_name}"," t""é "\nS\n',
        "b": "Code,ticker\r\nC,t\r\n",
        "c": "Ticker\n",
    }
    ticker_lists = loading.load_ticker_lists(spark, "", write_files(tmp_path, files))
    assert collect_sorted_rows(ticker_lists) == [
        ("a", 1, "Ticker", ' t"é '),
        ("a", 2, "Ticker", None),
        ("b", 1, "Code", "C"),
    ]


def test_logs_missing_indicator_files_and_loads_the_rest(spark, tmp_path, caplog):
    files = {
        "DGS2.csv": "2019-01-01,9\n2019-01-02,1.5\n\n1/3/2019,.\r\n2019-01-04\n2019-13-01,2\nend of listing",
        "vixpc.csv": "",
        "other.csv": "Date,Rate\n2019-01-02,1\n",
    }
    with caplog.at_level(logging.WARNING):
        indicators = loading.load_market_indicators(
            spark, "", write_files(tmp_path, files)
        )
    assert collect_sorted_rows(indicators) == [
        ("dgs2", 2, day(1), 1.5),
        ("dgs2", 4, day(2), None),
        ("dgs2", 5, day(3), None),
    ]
    assert "equitypc.csv, indexpc.csv, totalpc.csv, vixpc.csv" in caplog.text


def test_read_csv_returns_none_for_missing_file(spark, tmp_path):
    input_dir = write_files(tmp_path, {"plain.csv": "a,b\n1,x\n"})
    assert collect_sorted_rows(read_csv(spark, f"{input_dir}/plain.csv")) == [(1, "x")]
    assert read_csv(spark, f"{input_dir}/absent.csv") is None


@pytest.mark.parametrize(("max_stocks", "tickers"), [(2, 1), (5, 2), (0, 6), (None, 6)])
def test_max_stocks_limits_universe_to_first_list_entries(
    spark, odd_dir, caplog, max_stocks, tickers
):
    assert (
        loading.load_universe_bars(spark, odd_dir, max_stocks=max_stocks)
        .select("ticker")
        .distinct()
        .count()
        == tickers
    )
    assert ("' LONG'" in caplog.text) == (max_stocks != 2)


def test_new_snapshot_replaces_previous_version(spark, tmp_path):
    tickers = ["A", "a", "001", "../%41 +*é"]
    rows = [
        row
        for index, ticker in enumerate(tickers)
        for row in make_daily_bars(ticker, [0.1 + 0.2, None, 3.0], 10 * index)
    ]
    data_dir = write_input_file(tmp_path, "daily_bars", rows[::-1])
    output_dir = str(tmp_path / "output")
    assert {
        row.ticker
        for row in loading.snapshot_bars(
            spark, data_dir, output_dir=output_dir
        ).collect()
    } == set(tickers)
    assert load_per_ticker(spark, output_dir, "snapshot.csv", tickers[3]).count() == 3

    loading.snapshot_bars(
        spark, data_dir, ["A"], end=str(day(2)), output_dir=output_dir
    )
    assert [
        row.close_price
        for row in load_per_ticker(spark, output_dir, "snapshot.csv").collect()
    ] == [0.1 + 0.2, None]
    (part_file,) = (tmp_path / "output/snapshot.csv/v00000002/ticker=A").glob("*.csv")
    assert [line[:10] for line in part_file.read_text().splitlines()] == [
        "bar_date,o",
        "2019-01-01",
        "2019-01-02",
    ]


@pytest.mark.parametrize("name", ["result.csv", "result.json", "result"])
def test_results_round_trip_and_uncommitted_version_is_ignored(spark, tmp_path, name):
    output_dir = str(tmp_path / "not/there/yet")
    with pytest.raises(FileNotFoundError, match=f"not/there/yet/{name}"):
        load_result(spark, output_dir, name)
    df = spark.sql(
        r"""VALUES (9223372036854775807L, ' a,"b"\n\\', 1e-300D, TIMESTAMP_NTZ'2021-03-14 02:30:00.000001'),
        (1L, NULL, NULL, NULL), (2L, '', 0D, NULL)"""
    )
    save_result(df.limit(1), output_dir, name)
    save_result(df, output_dir, name)
    df.limit(1).write.json(get_next_version_path(spark, f"{output_dir}/{name}"))
    assert_tables_equal(load_result(spark, output_dir, name), df, tolerance=0)

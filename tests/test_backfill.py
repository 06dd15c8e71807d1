"""Tests for reading large files in input splits, loading dumps into a store, and pruning files by range."""

import logging
from contextlib import contextmanager
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from tests.support import assert_tables_equal, day
from tests.test_csv_tables import write
from tickloom.functions.arrow import create_local_df
from tickloom.plans.loading import ingest_bar_files
from tickloom.sources import lines

HEADER = "msg_id,ticker,ts,open_price,high_price,low_price,close_price,volume\n"


@contextmanager
def split_size(spark, size):
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(size))
    try:
        yield
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.mark.parametrize("size", [257, 1_000, 10**8])
def test_line_numbers_are_independent_of_split_size(spark, tmp_path, size):
    # Synthetic files with split boundaries inside characters, line endings, a run of empty lines and a very long line.
    fragments = Random(0).choices(
        ["a,b", "é😀", "lone\rreturn", "\n", "\r\n", "\n\n"], k=2_000
    )
    files = {
        "large +%41.csv": "\ufeff" + "\r\n" * 400 + "".join(fragments) + "x" * 900,
        "small": "h\n1",
        "blank": "\n\n",
    }
    input_dir = write(tmp_path, files)
    files_df = create_local_df(spark, files.items(), "file_name string, content string")
    with split_size(spark, size):
        partition_ids = (
            lines.scan_splits(spark, [input_dir])
            .filter("file_name LIKE 'large%'")
            .selectExpr("line_id >> 33")
        )
        assert (partition_ids.distinct().count() > 8) == (size <= 1_000)
        assert_tables_equal(lines.read_folder(spark, input_dir), lines.unpack(files_df))


def test_ingests_price_file_across_multiple_splits(spark, tmp_path):
    content = "\nVolume,Date,Open,High,Low,Close\n" + "".join(
        f"{n},{day(n)},1,1,1,1\n" for n in range(3, 500)
    )
    with split_size(spark, 1_000):
        bars = ingest_bar_files(spark, "unused", write(tmp_path, {"A.csv": content}))
    assert sorted(bars.select("line_no", "volume").collect()) == [
        (n, n) for n in range(3, 500)
    ]

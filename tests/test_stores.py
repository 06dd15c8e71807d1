import pytest

from tests.support import make_daily_bars, day, write_input_file
from tickloom.sources import filesystem, results
from tickloom.sources.tables import read_table
from tickloom.sources.workspace import materialize, temporary_scope

# Synthetic archive file whose first date is duplicated.
ARCHIVE_CSV = "Date,Open,High,Low,Close,Volume\n2018-12-31,1e999,1,1,1,5\n2018-12-31,2,2,2,2,5\n2019-01-01,3,3,3,3,5\n"


@pytest.fixture
def data_dir(tmp_path):
    late_bar = make_daily_bars("A", [None], first_id=5)[0]
    write_input_file(
        tmp_path,
        "bar_files",
        [
            {"file_name": "A.csv", "content": ARCHIVE_CSV},
            {"file_name": "B.csv", "content": None},
        ],
    )
    write_input_file(
        tmp_path,
        "daily_bars",
        [late_bar | {"loaded_at": late_bar["loaded_at"].replace(year=2020)}],
    )
    return write_input_file(
        tmp_path, "daily_bars", make_daily_bars("A", [7.0, float("nan")], first_id=10)
    )


def collect_bars(bars):
    return sorted(
        (row.bar_date, row.origin, row.source_row, row.open_price, row.volume)
        for row in bars.collect()
    )


EXPECTED = [
    (day(-1), "archive", 2, None, 5),
    (day(0), "download", 5, None, 100),
    (day(1), "download", 11, None, 100),
]


def test_intermediate_tables_are_deleted_on_scope_exit(spark):
    outer_df = materialize(spark.range(3))
    with temporary_scope():
        (scoped_file,) = materialize(spark.range(3).coalesce(1)).inputFiles()
        assert filesystem.exists(spark, scoped_file)
    assert not filesystem.exists(spark, scoped_file) and outer_df.count() == 3

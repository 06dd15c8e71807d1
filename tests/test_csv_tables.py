from tickloom.plans.loading import (
    check_bar_file_columns,
    ingest_bar_files,
    profile_csv_files,
)
from tickloom.sources.csv_tables import load_file
from tickloom.sources.lines import read_folder

# Synthetic test files; some are intentionally malformed.
FILES = {
    "mixed one.csv": '﻿\r\nid,"price, net",note,blank\r\n+1,1e999,"N/A"\r\n\r\n-2,.5, 7,\r\n+1,1e999,nan,NULL\r\n3\r\n',
    "header.txt": "a,a\n",
    "wide.csv": "a,b\n1,2\n1,2,\n",
    "empty.csv": "",
    "garbled.csv": "price\n1\n2\n#ERR\n",
}
UNREADABLE = (0, None, "unreadable", None, None, None, None, None)


def write(directory, files):
    for name, content in files.items():
        (directory / name).write_bytes(content.encode())
    return str(directory)


def test_profiles_each_file_using_its_own_header(spark, tmp_path, caplog):
    (tmp_path / "subfolder").mkdir()
    profile = profile_csv_files(
        spark, "unused", [write(tmp_path, FILES), str(tmp_path / "absent")]
    )
    assert [row[1:] for row in profile.orderBy("file_name", "column_no").collect()] == [
        ("empty.csv", *UNREADABLE),
        ("garbled.csv", 1, "price", "text", 3, 0, 0, None, None),
        ("header.txt", 1, "a", "empty", 0, 0, 0, None, None),
        ("header.txt", 2, "a", "empty", 0, 0, 0, None, None),
        ("mixed one.csv", 1, "id", "integer", 4, 1, 0, -2, 3),
        ("mixed one.csv", 2, "price, net", "number", 4, 1, 1, 0.5, 0.5),
        ("mixed one.csv", 3, "note", "text", 4, 1, 3, None, None),
        ("mixed one.csv", 4, "blank", "empty", 4, 1, 4, None, None),
        ("wide.csv", *UNREADABLE),
    ]
    assert (
        "absent is missing" in caplog.text and "2 files are unreadable" in caplog.text
    )


def test_load_file_infers_schema(spark, tmp_path, caplog):
    lines_df = read_folder(spark, write(tmp_path, FILES))
    df = load_file(lines_df, "mixed one.csv")
    assert df.dtypes == [
        ("id", "bigint"),
        ("price, net", "double"),
        ("note", "string"),
        ("blank", "string"),
    ]
    assert df.orderBy("id").collect()[:2] == [
        (-2, 0.5, " 7", None),
        (1, float("inf"), None, None),
    ]
    assert (
        load_file(lines_df, "wide.csv") is None
        and load_file(lines_df, "other.csv") is None
    )
    assert (
        "wide.csv is unreadable" in caplog.text
        and "other.csv is missing" in caplog.text
    )


def test_accepts_price_file_with_leading_empty_lines(spark, tmp_path):
    input_dir = write(
        tmp_path,
        {"A.csv": "﻿\n\r\nDate,Open,High,Low,Close,Volume\n2019-01-02,1,2,3,4,5\n"},
    )
    assert ingest_bar_files(spark, "unused", input_dir).select(
        "line_no", "close_price"
    ).collect() == [(4, 4)]
    assert check_bar_file_columns(spark, "unused", input_dir).collect() == [
        ("A.csv", "", True, False, 1, True)
    ]

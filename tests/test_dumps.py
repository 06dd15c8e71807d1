"""Check that the code generated for dump parsing stays within the JVM's JIT method size limit."""

import re

from tickloom.sources.dumps import DUMP_COLUMNS, parse_dumps
from tickloom.sources.lines import read_files

MAX_JIT_METHOD_BYTES = 8_000


def test_generated_methods_stay_within_jit_size_limit(spark, tmp_path, capsys):
    # Synthetic dump; the second message is intentionally malformed.
    messages = ["A,2020-01-02 10:00:00,1,1,2,,4,5", "A,2020-01-02 10:01:00,2,x,2,3,4,y"]
    (tmp_path / "feed.csv").write_text("\n".join([",".join(DUMP_COLUMNS), *messages]))
    parsed = parse_dumps(
        read_files(spark, [str(tmp_path / "feed.csv")]), percent_encoded=True
    )
    assert {row.msg_id: row.reason for row in parsed.collect()} == {
        1: None,
        2: "unreadable: open_price,volume",
    }
    parsed.explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < MAX_JIT_METHOD_BYTES

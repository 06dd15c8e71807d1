"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import re
import string
from collections.abc import Mapping, Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.arrow import create_local_df

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row count score id bucket tokens spans start size digest topic n_tokens rate length removed_lines".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "word",
    "WORD",
    "\n\nword\n",
    "É é non-breaking space \x00 \x1c \x85 😀 日本語",
    # The second word is crafted to collide with the first under the fast fingerprint hash.
    "responsibilities",
    "nbailpsb(?:=ff02",
    "x" * 70_000,
    "same " * 3_000,
]


def make_docs_df(
    spark: SparkSession, texts: Sequence[str | None] | Mapping[int, str | None]
) -> DataFrame:
    """Create a multi-partition DataFrame of documents, numbered from zero unless IDs are provided."""
    id_text_pairs = texts.items() if isinstance(texts, Mapping) else enumerate(texts)
    return create_local_df(
        spark,
        [
            (doc_id, text, "en", "web", len(text or ""))
            for doc_id, text in id_text_pairs
        ],
        SCHEMA,
    )


def make_messy_docs_df(
    spark: SparkSession, texts: Sequence[str | None]
) -> tuple[DataFrame, dict[int, str]]:
    """Return a messy DataFrame of ``texts`` plus the edge cases, and the expected text for each ID.

    IDs are unordered and include negative and very large values. One row has a null ID, one row is duplicated,
    and one ID has a second text that should be discarded during deduplication.
    """
    rows = [
        ((-1) ** i * (i << 40), text)
        for i, text in enumerate([*texts, *EDGE_CASE_TEXTS])
    ]
    dirty_rows = [(None, rows[-1][1]), rows[-1], (rows[-2][0], "a lesser text")]
    docs = create_local_df(
        spark, [(*row, None, None, None) for row in dirty_rows + rows], SCHEMA
    )
    return docs.withColumns({name: F.lit("clash") for name in CONFLICTING_COLUMNS}), {
        doc_id: text or "" for doc_id, text in rows
    }


def split_words(text: str, lower: bool = False) -> list[str]:
    """Split text on ASCII whitespace. If ``lower`` is set, lowercase ASCII letters only."""
    normalized = (
        text.translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase))
        if lower
        else text
    )
    return re.findall(r"[^\x20\x09-\x0D]+", normalized)


def generate_words(rng: Random, length: int, vocab_size: int = 5_000) -> list[str]:
    """Generate random words with a Zipf-like frequency distribution."""
    return [f"w{int(vocab_size ** rng.random())}" for _ in range(length)]


def edited(
    rng: Random, words: Sequence[str], n_edits: int, vocab_size: int = 5_000
) -> list[str]:
    """Return a copy of ``words`` with random substitutions, insertions and deletions."""
    words = list(words)
    for _ in range(n_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randrange(2)] = generate_words(
            rng, rng.randrange(2), vocab_size
        )
    return words


def collect_by_id(df: DataFrame) -> dict[int, dict]:
    """Collect rows into a dict keyed by ``doc_id``, asserting that IDs are unique."""
    rows = df.toArrow().to_pylist()
    rows_by_id = {row.pop("doc_id"): row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def is_match(left: set, right: set, percent: int) -> bool:
    """Return whether both sets are non-empty and their Jaccard similarity meets the ``percent`` threshold."""
    return bool(left) and 100 * len(left & right) >= percent * len(left | right)


def reference_components(nodes: Sequence, edges: Sequence[tuple]) -> dict:
    """Map each node to the smallest node in its connected component by merging sets."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}

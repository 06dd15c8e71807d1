from hashlib import sha256
from random import Random

import numpy as np
import pytest

from tests.llm.corpora import (
    collect_by_id,
    make_messy_docs_df,
    make_docs_df,
    split_words,
)
from tickloom.llm.exact_dedup import build_index, deduplicate, deduplicate_corpus
from tickloom.llm.perfect_hash import PerfectHash


def reference_exact_dedup(texts):
    normalized_texts = {
        doc_id: "".join(split_words(text)) for doc_id, text in texts.items()
    }
    result = {}
    for doc_id, normalized in normalized_texts.items():
        group = [
            other_id for other_id in texts if normalized_texts[other_id] == normalized
        ]
        keep_id = min(group, key=lambda other_id: (-len(texts[other_id]), other_id))
        result[doc_id] = {
            "keep_id": keep_id,
            "group_size": len(group),
            "kept": keep_id == doc_id,
        }
        result[doc_id]["text_sha256"] = sha256(normalized.encode()).hexdigest()
    return result


@pytest.mark.parametrize("size", [0, 1, 2, 1_000, 50_000])
def test_hash_is_perfect_minimal_and_compact(size):
    keys = np.random.default_rng(size).integers(0, 1 << 63, (size, 4)).astype(np.uint64)
    keys[:, :3] = 7
    perfect_hash = PerfectHash.build(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(size))
    assert 8 * len(perfect_hash.bits) <= 3.6 * size + 64


@pytest.mark.parametrize("history_until", [None, -(1 << 62)])
def test_duplicate_groups_match_brute_force_for_any_history_cutoff(
    spark, history_until
):
    rng = Random(0)
    texts = [
        rng.choice(["", " ", "\n\t"]).join(f"é{int(80 ** rng.random())}")
        for _ in range(300)
    ]
    docs, texts = make_messy_docs_df(spark, texts)
    assert collect_by_id(
        deduplicate_corpus(docs, history_until).drop("history_id")
    ) == reference_exact_dedup(texts)


def test_deduplicates_new_documents_against_persisted_index(spark, tmp_path):
    history = {
        1: "old  text",
        2: "old text",
        3: "short",
        4: "edited since",
        5: "deleted since",
    }
    build_index(make_docs_df(spark, history), shard_digests=2).write.parquet(
        str(tmp_path / "index")
    )
    archived_docs = make_docs_df(
        spark, {1: "old  text", 3: "short", 4: "now something else"}
    )
    new_docs = {
        10: "oldtext",
        11: "s h o r t",
        12: "new",
        13: "new",
        14: "edited since",
        15: "edited  since",
    }
    new_docs = make_docs_df(spark, new_docs | {16: "deleted since"})
    actual = collect_by_id(
        deduplicate(
            new_docs, spark.read.parquet(str(tmp_path / "index")), archived_docs
        )
    )
    assert {
        doc_id: (row["keep_id"], row["group_size"], row["history_id"])
        for doc_id, row in actual.items()
    } == {
        10: (1, 1, 1),
        11: (11, 1, 3),
        12: (12, 2, None),
        13: (12, 2, None),
        14: (15, 2, None),
        15: (15, 2, None),
        16: (16, 1, None),
    }


def test_empty_input(spark):
    assert deduplicate_corpus(make_docs_df(spark, [])).collect() == []

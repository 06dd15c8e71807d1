import json
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.corpora import collect_by_id, make_messy_docs_df, make_docs_df
from tickloom.llm import tokenizing
from tickloom.llm.token_counts import read_cached_counts, count_tokens
from tickloom.llm.tokenizing import Vocabulary, tokenizer_path

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"
PIECES = "piece_bpe_32k.model"
FRAGMENTS = [*" \n\t\r\v\x1c\x85\xa0    　.,'1aZéßΣİ́😀日\0", "  ", "'s", "'ll", "the"]


def reference_token_ids(path, texts):
    if path.endswith(".model"):
        return SentencePieceProcessor(model_file=path).encode(texts)
    return [
        encoding.ids
        for encoding in Tokenizer.from_file(path).encode_batch(
            texts, add_special_tokens=False
        )
    ]


def assert_ids_match_reference(path, calls):
    rng = Random(0)
    encode = Vocabulary.read(path).encoder()
    for _ in range(calls):
        fragments = [*FRAGMENTS, "<|endoftext|>", "<|ENDOFTEXT|>", *[" "] * 6]
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(2_000)
        ]
        token_ids, offsets = encode(pa.array(["sliced off", *texts])[1:])
        assert [
            doc_tokens.tolist() for doc_tokens in np.split(token_ids, offsets[1:-1])
        ] == reference_token_ids(path, texts)


@pytest.mark.parametrize("name", [BYTE_BPE, WORD_BPE, PIECES])
def test_token_ids_match_reference_on_edge_case_text(name):
    assert_ids_match_reference(tokenizer_path(name), calls=5)


def test_token_ids_match_reference_after_cache_overflow(monkeypatch):
    monkeypatch.setattr(tokenizing, "MEMO_SLOTS", 64)
    monkeypatch.setattr(tokenizing, "MEMO_IDS", 30_000)
    assert_ids_match_reference(tokenizer_path(BYTE_BPE), calls=5)


def test_falls_back_to_full_text_when_per_word_encoding_is_unsupported(tmp_path):
    config = json.loads(Path(tokenizer_path(BYTE_BPE)).read_text(encoding="utf-8"))
    config["normalizer"] = {"type": "Strip", "strip_left": True, "strip_right": True}
    (tmp_path / "stripping.json").write_text(json.dumps(config))
    assert_ids_match_reference(str(tmp_path / "stripping.json"), calls=1)


def test_counts_match_reference_on_messy_input(spark):
    docs, texts = make_messy_docs_df(
        spark, ["one two", "one two", "one  two", "a <|endoftext|> b"]
    )
    counts = map(
        len, reference_token_ids(tokenizer_path(BYTE_BPE), list(texts.values()))
    )
    assert collect_by_id(count_tokens(docs, tokenizer_path(BYTE_BPE))) == {
        doc_id: {"n_bytes": len(text.encode()), "n_tokens": count, "from_cache": False}
        for (doc_id, text), count in zip(texts.items(), counts)
    }


def test_encodes_and_appends_only_distinct_cache_misses_per_tokenizer(spark, tmp_path):
    def count_with_cache(texts, tokenizer_name, **options):
        actual = collect_by_id(
            count_tokens(
                make_docs_df(spark, texts),
                tokenizer_path(tokenizer_name),
                str(tmp_path),
                **options,
            )
        )
        rows = [
            (actual[doc_id]["n_tokens"], actual[doc_id]["from_cache"])
            for doc_id in range(len(texts))
        ]
        return rows, read_cached_counts(spark, str(tmp_path)).count()

    assert count_with_cache(["a b", "a b", None, ""], BYTE_BPE) == (
        [(2, False), (2, False), (0, False), (0, False)],
        2,
    )
    assert count_with_cache(["a b c", "a b"], BYTE_BPE) == ([(3, False), (2, True)], 3)
    assert count_with_cache(["  a b "], BYTE_BPE, normalize=F.trim) == ([(2, True)], 3)
    assert count_with_cache(["a b"], PIECES) == ([(2, False)], 4)


def test_empty_input(spark):
    assert (
        count_tokens(make_docs_df(spark, []), tokenizer_path(BYTE_BPE)).collect() == []
    )

import hashlib
import zlib

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.llm.corpora import collect_by_id
from tests.llm.test_pii import reference_pattern_spans
from tests.llm.test_secret_scan import reference_secret_spans
from tests.support import assert_tables_equal
from tickloom.llm import queries
from tickloom.llm.pii import PATTERN_KINDS
from tickloom.llm.secret_patterns import BASE_KINDS
from tickloom.llm.tokenizing import tokenizer_path
from tickloom.specifications import build_specification_query

QUERIES_WITH_SQL_SPEC = [
    "repeated_passages",
    "similar_documents",
    "exact_duplicates",
    "near_duplicate_groups",
    "repeated_lines",
]
QUERIES_WITH_SQL_SPEC += ["spelling_variants", "hard_negatives"]


@pytest.fixture(scope="module")
def texts(larger_sample_dir):
    return {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{larger_sample_dir}/documents.parquet").to_pylist()
    }


@pytest.mark.parametrize("name", QUERIES_WITH_SQL_SPEC)
def test_query_matches_sql_spec(spark, sample_dir, name):
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
        assert_tables_equal(
            getattr(queries, name)(spark, sample_dir),
            connection.sql(build_specification_query(name)).to_arrow_table(),
        )


def test_quality_scores_predict_held_out_labels(spark, larger_sample_dir, texts):
    scores = collect_by_id(queries.quality_scores(spark, larger_sample_dir))
    assert {doc_id: row["held_out"] for doc_id, row in scores.items()} == {
        doc_id: zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in texts
    }
    labels = pq.read_table(f"{larger_sample_dir}/labels.parquet").to_pylist()
    for quality in (0, 1):
        class_scores = [
            scores[row["doc_id"]] for row in labels if row["quality"] == quality
        ]
        assert (
            np.mean(
                [row["predicted"] == quality for row in class_scores if row["held_out"]]
            )
            > 0.9
        )


def test_pii_summary_matches_reference(spark, larger_sample_dir, texts):
    actual = collect_by_id(queries.personal_data(spark, larger_sample_dir))
    for doc_id, text in texts.items():
        spans = sorted(reference_pattern_spans(text), key=lambda span: span[1])
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        counts = {
            f"n_{kind}": sum(span[0] == kind for span in spans)
            for kind in PATTERN_KINDS
        }
        reported_spans = set(actual[doc_id].pop("spans").split(",")) - {""}
        assert actual[doc_id] == counts | {
            "base_sha256": hashlib.sha256(serialized.encode()).hexdigest()
        }
        assert len(reported_spans & set(serialized.split(","))) == len(spans)
        # In these texts, the patterns only miss entities that are adjacent or overlapping.
        for kind, start, end in (span.split(":") for span in reported_spans):
            assert (kind, 0, int(end) - int(start)) in reference_pattern_spans(
                text[int(start) : int(end)]
            )


def test_token_counts_flag_long_documents(spark, larger_sample_dir, texts):
    encodings = Tokenizer.from_file(
        tokenizer_path(queries.COUNTING_VOCABULARY)
    ).encode_batch(list(texts.values()))
    assert collect_by_id(queries.token_counts(spark, larger_sample_dir)) == {
        doc_id: {
            "n_bytes": len(text.encode()),
            "n_tokens": len(encoding),
            "over_limit": len(encoding) > 1_024,
        }
        for (doc_id, text), encoding in zip(texts.items(), encodings)
    }


def test_packing_manifest_covers_all_tokens_with_little_padding(
    spark, larger_sample_dir, texts
):
    encodings = Tokenizer.from_file(
        tokenizer_path(queries.PACKING_VOCABULARY)
    ).encode_batch(list(texts.values()))
    token_ids = {
        doc_id: np.array([*encoding.ids, 1], "<u4")
        for doc_id, encoding in zip(texts, encodings)
    }
    pieces = queries.packed_pieces(spark, larger_sample_dir).collect()
    for piece in pieces:
        assert piece.doc_tokens == len(token_ids[piece.doc_id])
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.doc_id][piece.start : piece.start + piece.length]
        )
    total_tokens = sum(map(len, token_ids.values()))
    assert (
        sum(piece.length for piece in pieces)
        == total_tokens
        > 0.99 * 2_048 * len({piece.sequence_id for piece in pieces})
    )


def test_secret_summary_matches_reference_without_false_positives(
    spark, larger_sample_dir, texts
):
    actual = collect_by_id(queries.secret_findings(spark, larger_sample_dir))
    assert sum(row["n_live"] for row in actual.values()) > 10
    for doc_id, text in texts.items():
        spans = reference_secret_spans(text)
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        counts = {
            f"n_{kind}": sum(span[0] == kind for span in spans) for kind in BASE_KINDS
        }
        assert actual[doc_id].pop("n_live") + actual[doc_id].pop("n_example") == len(
            spans
        )
        assert actual[doc_id] == counts | {
            "base_sha256": hashlib.sha256(serialized.encode()).hexdigest(),
            "spans": serialized,
        }

"""The operators as jobs: each takes a session and a folder of tables such as ``documents.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm import (
    exact_dedup,
    inverted_index,
    jaccard_join,
    line_dedup,
    mixing,
    packing,
    pii,
    quality,
    search,
)
from tickloom.llm.hard_negatives import mine_hard_negatives
from tickloom.llm.secret_patterns import BASE_KINDS
from tickloom.llm.secret_scan import find_secrets
from tickloom.llm.spelling import group_variants, extract_words, vocabulary
from tickloom.llm.substrings import remove_repeated_passages
from tickloom.llm.token_counts import count_tokens
from tickloom.llm.tokenizing import tokenizer_path

HELD_OUT = "crc32(cast(doc_id AS string)) % 3 = 1"
COUNTING_VOCABULARY = "byte_bpe_50k.json"
PACKING_VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT = 1


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read annotator labels for a subset of the documents: ``doc_id``, ``quality`` and ``toxic``."""
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document, holding a third of the labels out of training for evaluation."""
    docs = read_documents(spark, data_dir)
    network = quality.fit_classifier(
        docs, read_labels(spark, data_dir).filter(f"NOT ({HELD_OUT})")
    )
    return quality.score_quality(docs, network).selectExpr(
        "doc_id", f"{HELD_OUT} AS held_out", "score", "predicted"
    )


def repeated_passages(
    spark: SparkSession, data_dir: str, window: int = 35
) -> DataFrame:
    """Return each document's count of words in repeated passages and a digest of the remaining text."""
    cleaned = remove_repeated_passages(read_documents(spark, data_dir), window)
    normalized_text = F.trim(F.regexp_replace("text", r"[ \t-\r]{2,}|[\t-\r]", " "))
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: counts and a digest of the pattern matches, plus a list of all spans."""
    findings = pii.find_personal_data(read_documents(spark, data_dir), pii.fit_tagger())
    span_list_sql = "array_join(transform({}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"
    return findings.selectExpr(
        "*", "filter(spans, span -> span.by_pattern) AS base"
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(base, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in pii.PATTERN_KINDS
        ),
        f"sha2({span_list_sql.format('base')}, 256) AS base_sha256",
        f"{span_list_sql.format('spans')} AS spans",
    )


def sample_tempered_mixture(
    docs: DataFrame,
    budget_share: float = 0.5,
    temperature: float = 2.0,
    topics: int = 8,
) -> DataFrame:
    """Sample documents for ``budget_share`` of the words, rebalancing sources, languages and topics by temperature."""
    metadata = mixing.build_doc_metadata(docs, topics)
    targets = mixing.tempered_targets(metadata, ["source", "lang"], temperature)
    targets["topic"] = mixing.conditional_tempered_targets(
        metadata, "topic", "lang", budget_share, temperature
    )
    return mixing.mix(metadata, targets, budget_share)


def source_mixture(
    spark: SparkSession,
    data_dir: str,
    targets: mixing.Targets | None = None,
    budget_share: float = 0.5,
    topics: int = 8,
) -> DataFrame:
    """Return each document's sampling probability and ``sampled`` flag for a mixture of ``budget_share`` of the corpus.

    ``targets`` assigns weights to the values of any of ``source``, ``lang`` and ``topic``. If omitted, temperature
    sampling is applied to all three.
    """
    docs = read_documents(spark, data_dir)
    if targets is None:
        mixture = sample_tempered_mixture(docs, budget_share, topics=topics)
    else:
        mixture = mixing.mix(
            mixing.build_doc_metadata(docs, topics), targets, budget_share
        )
    return mixture.selectExpr(
        *mixture.drop("rate", "copies").columns,
        "rate AS probability",
        "copies > 0 AS sampled",
    )


def similar_documents(
    spark: SparkSession, data_dir: str, k: int = 10, every: int = 20
) -> DataFrame:
    """Return the top ``k`` BM25 matches for each document whose id is divisible by ``every``, including self-matches."""
    docs = read_documents(spark, data_dir)
    return search.top_k(
        docs.filter(F.col("doc_id") % every == 0), inverted_index.build_index(docs), k
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the copy retained by exact deduplication, ignoring whitespace differences."""
    return exact_dedup.deduplicate_corpus(read_documents(spark, data_dir)).drop(
        "history_id"
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    limit: int = 1024,
    cache_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed the context length ``limit``."""
    vocabulary_path = tokenizer_path(COUNTING_VOCABULARY, tokenizer_dir)
    counts = count_tokens(read_documents(spark, data_dir), vocabulary_path, cache_dir)
    return counts.select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, linked by at least 85% Jaccard similarity of 4-word shingles."""
    return jaccard_join.near_duplicates(
        read_documents(spark, data_dir), shingle_words=4, percent=85
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines that share at least 80% of their words with an earlier line."""
    return line_dedup.remove_repeated_lines(read_documents(spark, data_dir)).drop(
        "removed_lines"
    )


def build_packing_manifest(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in 2,048-token sequences, with a checksum instead of its token ids."""
    pieces = packing.split_into_pieces(
        docs, tokenizer_path(PACKING_VOCABULARY, tokenizer_dir), END_OF_DOCUMENT
    )
    return packing.assign_sequences(
        pieces.selectExpr(
            "doc_id", "start", "length", "crc32(ids) AS ids_crc32", "doc_tokens"
        )
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Build the packing manifest for the whole corpus."""
    return build_packing_manifest(read_documents(spark, data_dir), tokenizer_dir)


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every word of the corpus with the more frequent spelling that it is a variant of, if there is one."""
    return group_variants(vocabulary(extract_words(read_documents(spark, data_dir))))


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labelled embeddings: ``vec_id``, ``embedding`` and ``label``."""
    return spark.read.parquet(f"{data_dir}/embeddings.parquet")


def hard_negatives(spark: SparkSession, data_dir: str, every: int = 100) -> DataFrame:
    """Mine the top positives, and the hardest negatives for each, for vectors whose id is divisible by ``every``."""
    return mine_hard_negatives(
        read_embeddings(spark, data_dir), F.col("vec_id") % every == 0
    )


def secret_findings(
    spark: SparkSession,
    data_dir: str,
    owner: str = "source",
    repository: str = "doc_id",
) -> DataFrame:
    """Report secrets per document: counts and a digest of base matches, all spans, and live/example verdict counts."""
    findings = find_secrets(read_documents(spark, data_dir), owner, repository)
    span_list_sql = "array_join(transform({}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"
    span_count_sql = "bigint(size(filter(spans, span -> span.{0} = '{1}'))) AS n_{1}"
    return findings.selectExpr(
        "*", f"filter(spans, span -> span.kind IN {BASE_KINDS}) AS base"
    ).selectExpr(
        "doc_id",
        *(span_count_sql.format("kind", kind) for kind in BASE_KINDS),
        f"sha2({span_list_sql.format('base')}, 256) AS base_sha256",
        f"{span_list_sql.format('spans')} AS spans",
        *(span_count_sql.format("verdict", verdict) for verdict in ("live", "example")),
    )

"""Build packed training sequences from raw documents: quality filtering, exact and near deduplication, mixing, packing.

Each stage processes the full output of the previous stage, and every stage except packing preserves the input schema.
All stages treat null text as empty, process text of any length without truncation, drop rows with a null ``doc_id``,
treat rows with the same ID as one document, and return an empty result for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.llm.corpus import filter_by_doc_ids, materialize
from tickloom.llm.exact_dedup import deduplicate_corpus
from tickloom.llm.jaccard_join import near_duplicates
from tickloom.llm.quality import fit_classifier, filter_high_quality
from tickloom.llm.queries import (
    build_packing_manifest,
    read_documents,
    read_labels,
    sample_tempered_mixture,
)


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labels and drop low-quality or empty documents. Keep all if there are no labels."""
    return filter_high_quality(docs, fit_classifier(docs, read_labels(spark, sf_dir)))


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, ignoring whitespace. Keep the longest document in each group, or the first on a tie."""
    return filter_by_doc_ids(docs, deduplicate_corpus(docs).filter("kept"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per connected component, using an 80% Jaccard threshold on five-word shingles."""
    return filter_by_doc_ids(
        docs,
        near_duplicates(docs, shingle_words=5, percent=80).filter(
            "doc_id = component_id"
        ),
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half the corpus by word count, weighting each source, language and topic by the square root of its size."""
    return filter_by_doc_ids(docs, sample_tempered_mixture(docs).filter("copies > 0"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack their chunks into sequences of 2,048 tokens."""
    return build_packing_manifest(docs)


STAGES = [
    ("quality", filter_by_quality),
    ("exact_dedup", drop_exact_duplicates),
    ("near_dedup", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs

"""Document quality scoring with a byte-level convolutional network (see ``byte_network``)."""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.arrow import create_local_df
from tickloom.llm.arrays import slice_text_batches
from tickloom.llm.byte_network import ByteNetwork, Chunks, train
from tickloom.llm.corpus import documents, materialize, texts
from tickloom.sources import filesystem
from tickloom.sources.workspace import temporary_scope


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 8_000,
    max_bytes: int = 32 << 20,
    steps: int = 800,
    seed: int = 0,
) -> ByteNetwork:
    """Train a classifier to predict ``labels.quality`` (0 or 1, joined on ``doc_id``) from text alone.

    The training sample is bounded: the ``max_documents`` labelled documents with the smallest hashes are added in hash
    order, skipping any that would take the total over ``max_bytes``. Texts are never truncated. Other label values and
    documents with conflicting labels are ignored. With no labels, the network scores every text 0.5.
    """
    docs = texts(docs)
    mean_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
    )
    valid_labels = mean_labels.filter("label IN (0, 1)").join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    sample_hash = F.xxhash64("doc_id", F.lit(seed))
    sampled_labels = valid_labels.orderBy(sample_hash, "doc_id").limit(max_documents)
    with temporary_scope():
        candidates, selected_ids, remaining_bytes = (
            materialize(docs.join(F.broadcast(sampled_labels), "doc_id")),
            [],
            max_bytes,
        )
        for _, doc_id, size in sorted(
            candidates.select(sample_hash, "doc_id", F.octet_length("text")).collect()
        ):
            if size <= remaining_bytes:
                selected_ids.append((doc_id,))
                remaining_bytes -= size
        sample = candidates.join(
            F.broadcast(
                create_local_df(docs.sparkSession, selected_ids, "doc_id long")
            ),
            "doc_id",
        )
        sample = sample.toArrow().sort_by("doc_id")
    return train(
        Chunks.of(sample["text"].combine_chunks()),
        sample["label"].to_numpy().astype(int),
        steps,
        seed,
    )


def score_quality(
    docs: DataFrame, network: ByteNetwork, threshold: float = 0.5
) -> DataFrame:
    """Return each document's ``doc_id``, ``score`` (probability of label 1) and ``predicted`` (1 if score >= threshold).

    Texts are scored in full regardless of length, and no shuffle is needed. A null or empty text has no training value,
    so a trained network scores it 0. Rows with a null id are dropped, duplicate ids count as one document, other
    columns are ignored, and empty input returns an empty result.
    """
    scores = texts(docs).select("doc_id", _score_column(network).alias("score"))
    return scores.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def filter_high_quality(
    docs: DataFrame, network: ByteNetwork, threshold: float = 0.5
) -> DataFrame:
    """Keep documents that ``score_quality`` predicts as high quality, with their columns unchanged and no shuffle."""
    return documents(docs).filter(_score_column(network) >= threshold)


def _score_column(network: ByteNetwork) -> Column:
    def score(text_array: pa.Array) -> pa.Array:
        batches = slice_text_batches([pa.record_batch({"text": text_array})])
        return pa.array(
            np.concatenate(
                [
                    [],
                    *(
                        network.probabilities(Chunks.of(batch["text"]))
                        for batch in batches
                    ),
                ]
            )
        )

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    scores = F.arrow_udf(score, "double")(text)
    is_trained = network.weights["output"].any()
    return F.when(text == "", 0.0).otherwise(scores) if is_trained else scores


def save_classifier(spark: SparkSession, network: ByteNetwork, path: str) -> None:
    """Save the network weights to a new JSON file."""
    filesystem.write_text_atomically(
        spark,
        path,
        json.dumps({name: values.tolist() for name, values in network.weights.items()}),
    )


def load_classifier(spark: SparkSession, path: str) -> ByteNetwork:
    """Load a network saved by ``save_classifier``."""
    weights = json.loads(filesystem.read_text(spark, path))
    return ByteNetwork(
        {name: np.array(values, np.float32) for name, values in weights.items()}
    )

from random import Random

import pytest

from tests.llm.corpora import (
    collect_by_id,
    make_messy_docs_df,
    generate_words,
    make_docs_df,
)
from tests.support import size_limits
from tickloom.llm.corpus import filter_by_doc_ids, materialize, shuffle_hash_join
from tickloom.session import get_shuffle_partitions


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_join_partition_count_scales_with_input_size(spark, how):
    rng = Random(0)
    docs = materialize(
        make_docs_df(spark, [" ".join(generate_words(rng, 100)) for _ in range(300)])
    )
    facts_df = materialize(
        spark.range(0, 300, 3).selectExpr("id AS doc_id", "2 * id AS fact")
    )
    expected = collect_by_id(shuffle_hash_join(docs, facts_df, how))
    partition_counts = []
    for join_bytes in (4_000, 2_000):
        with size_limits(spark, joinBytes=join_bytes):
            joined_df = shuffle_hash_join(docs, facts_df, how)
        partition_counts.append(joined_df.rdd.getNumPartitions())
    assert collect_by_id(joined_df) == expected and len(expected) == (
        300 if how == "left" else 100
    )
    assert get_shuffle_partitions(spark) < partition_counts[0] < partition_counts[1]


def test_join_uses_session_shuffle_partitions_when_size_is_unknown(spark):
    docs = spark.createDataFrame([(1, "one"), (2, "two")], "doc_id long, text string")
    joined_df = shuffle_hash_join(docs, docs.filter("doc_id = 2").select("doc_id"))
    assert joined_df.rdd.getNumPartitions() <= get_shuffle_partitions(spark)
    assert joined_df.collect() == [(2, "two")]


def test_filter_by_doc_ids_preserves_schema_and_deduplicates(spark):
    docs, texts = make_messy_docs_df(spark, ["first", "second"])
    filtered_df = filter_by_doc_ids(docs, docs.filter("doc_id != 0"))
    assert filtered_df.dtypes == docs.dtypes
    assert {
        doc_id: row["text"] or "" for doc_id, row in collect_by_id(filtered_df).items()
    } == {doc_id: text for doc_id, text in texts.items() if doc_id}

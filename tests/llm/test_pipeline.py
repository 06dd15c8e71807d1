from random import Random

import corpus_pipeline
from tests.llm.corpora import (
    collect_by_id,
    make_messy_docs_df,
    generate_words,
    make_docs_df,
)
from tickloom.functions.arrow import create_local_df
from tickloom.llm.corpus import materialize
from tickloom.llm.queries import read_documents, read_labels

LABELS_SCHEMA = "doc_id long, quality int"


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = Random(0)
    clean = [" ".join(generate_words(rng, 150)) for _ in range(60)]
    # These texts are deliberately corrupted.
    corrupted = [text.upper().replace(" ", "!! ") for text in clean[:20]]
    docs, texts = make_messy_docs_df(
        spark, [*clean, *corrupted, clean[0] + "\n", clean[2] + " and more"]
    )
    ids = list(texts)
    labels = [(doc_id, int(i < 60)) for i, doc_id in enumerate(ids[:80]) if i % 2]
    create_local_df(spark, labels, LABELS_SCHEMA).write.parquet(
        str(tmp_path / "labels.parquet")
    )

    ids_by_stage, (*filter_stages, (_, packing_stage)) = [
        set(ids)
    ], corpus_pipeline.STAGES
    for _, stage in filter_stages:
        result = materialize(stage(spark, docs, str(tmp_path)))
        assert (
            result.dtypes == docs.dtypes
            and collect_by_id(result).keys() <= ids_by_stage[-1]
        )
        docs = result
        ids_by_stage.append(collect_by_id(docs).keys())
    after_quality, after_exact_dedup, after_near_dedup, after_mixing = (
        stage_ids & set(ids[:82]) for stage_ids in ids_by_stage[1:]
    )
    assert after_quality == {*ids[:60], *ids[80:82]}
    assert after_quality - after_exact_dedup == {ids[0]}
    assert after_exact_dedup - after_near_dedup == {max(ids[2], ids[81])}
    assert 0 < len(after_mixing) < len(after_near_dedup)
    assert {
        piece.doc_id for piece in packing_stage(spark, docs, str(tmp_path)).collect()
    } == ids_by_stage[-1]


def test_every_stage_handles_messy_input(spark, tmp_path):
    docs, texts = make_messy_docs_df(spark, [])
    create_local_df(spark, [], LABELS_SCHEMA).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, str(tmp_path))
        assert result.dtypes == docs.dtypes
        assert {
            doc_id: row["text"] or "" for doc_id, row in collect_by_id(result).items()
        }.items() <= texts.items()
    assert {
        piece.doc_id
        for piece in corpus_pipeline.pack_sequences(spark, docs, "").collect()
    } == texts.keys()


def test_pipeline_packs_about_half_of_sample_corpus(spark, larger_sample_dir):
    packed_ids_df = (
        corpus_pipeline.run(spark, larger_sample_dir).select("doc_id").distinct()
    )
    retained_df = read_documents(spark, larger_sample_dir).join(packed_ids_df, "doc_id")
    assert (
        300 < retained_df.count() == retained_df.select("text").distinct().count() < 550
    )
    assert (
        retained_df.join(read_labels(spark, larger_sample_dir), "doc_id")
        .filter("quality = 0")
        .isEmpty()
    )


def test_empty_input(spark, tmp_path):
    make_docs_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    create_local_df(spark, [], LABELS_SCHEMA).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []

from random import Random

import numpy as np
import pytest

from tests.llm.corpora import (
    collect_by_id,
    make_messy_docs_df,
    make_docs_df,
    split_words,
)
from tests.support import assert_tables_equal
from tickloom.functions.arrow import create_local_df
from tickloom.llm.mixing import (
    LOCAL_CELLS,
    MAX_SWEEPS,
    mix,
    rake,
    tempered_targets,
    conditional_tempered_targets,
)
from tickloom.llm.queries import source_mixture, sample_tempered_mixture

SCHEMA = "doc_id long, source string, lang string, topic string, n_tokens long"
GRID = np.array([[0, 0], [0, 1], [1, 0], [1, 1]])


@pytest.fixture(params=[LOCAL_CELLS, 0], ids=["in_memory", "as_table"])
def either_raking(request, monkeypatch):
    monkeypatch.setattr("tickloom.llm.mixing.LOCAL_CELLS", request.param)


def test_raking_matches_marginals_and_preserves_odds_ratio():
    available = np.array([400.0, 100, 100, 100])
    fitted = available * rake(
        GRID, available, [np.ones(2), np.ones(2)], budget=120, max_rate=1
    )
    assert fitted == pytest.approx([40, 20, 20, 40])


def reference_budget_allocation(budget, weights, limits):
    """Allocate ``budget`` in proportion to ``weights``, capped at ``limits``, using bisection."""
    low, high = 0.0, (limits / weights).max()
    for _ in range(100):
        mid = (low + high) / 2
        low, high = (
            (mid, high)
            if np.minimum(weights * mid, limits).sum() < budget
            else (low, mid)
        )
    return np.minimum(weights * high, limits)


def test_source_mixture_probabilities_match_reference_raking(
    spark, larger_sample_dir, caplog
):
    pdf = source_mixture(spark, larger_sample_dir).toArrow().to_pandas().fillna("none")
    sizes = {
        name: pdf.n_tokens.groupby(pdf[name]).sum()
        for name in ("topic", "lang", "source")
    }
    scales = np.full(len(pdf), 0.5)
    tokens = pdf.n_tokens.to_numpy()
    budget = pdf.n_tokens.sum() / 2
    targets = {
        name: reference_budget_allocation(budget, sizes[name] ** 0.5, sizes[name])
        for name in ("lang", "source")
    }
    targets["topic"] = 0 * sizes["topic"]
    for lang, lang_pdf in pdf.groupby("lang"):
        limits = lang_pdf.n_tokens.groupby(lang_pdf.topic).sum()
        shares = reference_budget_allocation(
            targets["lang"][lang], limits / sizes["topic"][limits.index] ** 0.5, limits
        )
        targets["topic"] = targets["topic"].add(shares, fill_value=0)
    groups = [
        ((pdf[name] == value).to_numpy(), target)
        for name in sizes
        for value, target in targets[name].items()
    ]
    for _ in range(MAX_SWEEPS):
        for mask, target in groups:
            # A group with too few tokens is sampled in full.
            floor = float(target >= tokens[mask].sum() * (1 - 1e-12))
            scales[mask] = np.maximum(
                scales[mask] * target / (np.minimum(scales[mask], 1) @ tokens[mask]),
                floor,
            )
    assert pdf.probability.to_numpy() == pytest.approx(np.minimum(scales, 1), rel=1e-5)
    assert [
        pdf.probability[mask] @ tokens[mask] for mask, _ in groups
    ] == pytest.approx([target for _, target in groups])
    assert "cannot all be met" not in caplog.text


def test_source_mixture_accepts_custom_targets(spark, larger_sample_dir):
    pdf = source_mixture(
        spark, larger_sample_dir, {"lang": {"en": 1, "fr": 3}}, budget_share=0.08
    ).toPandas()
    shares = (pdf.n_tokens * pdf.probability).groupby(
        pdf.lang
    ).sum() / pdf.n_tokens.sum()
    assert shares.to_dict() == pytest.approx({"en": 0.02, "fr": 0.06, "de": 0, "es": 0})


def test_conditional_targets_split_language_budget_across_topics(spark):
    cells = [
        ("en", "x", 6_400),
        ("en", "y", 3_600),
        ("de", "z", 2_499),
        ("de", None, 1),
        ("fr", "x", 0),
    ]
    df = create_local_df(
        spark, [(doc_id, "a", *cell) for doc_id, cell in enumerate(cells)], SCHEMA
    )
    weights = dict(
        conditional_tempered_targets(df, "topic", "lang", budget_share=0.168).collect()
    )
    assert weights == pytest.approx({"x": 800, "y": 600, "z": 699, None: 1})


def test_language_independent_topics_use_standard_tempering(spark):
    cells = [("en", "x", 900), ("en", "y", 100), (None, "x", 2_700), (None, "y", 300)]
    df = create_local_df(
        spark, [(doc_id, "a", *cell) for doc_id, cell in enumerate(cells)], SCHEMA
    )
    assert dict(
        conditional_tempered_targets(df, "topic", "lang", 0.1).collect()
    ) == pytest.approx({"x": 300, "y": 100})


def test_undersized_group_is_fully_sampled_and_shortfall_is_redistributed():
    available = np.array([10.0, 1_000, 1_000])
    cells = np.arange(3)[:, None]
    assert available * rake(
        cells, available, [np.array([2.0, 1, 3])], 410, 1
    ) == pytest.approx([10, 100, 300])


def test_smallest_cell_of_undersized_group_is_fully_sampled(caplog):
    rates = rake(
        GRID,
        np.array([1.0, 10_000, 500_000, 100_000]),
        [np.ones(2), np.ones(2)],
        100_000,
        1,
    )
    assert list(rates[:2]) == [1, 1] and not caplog.text


def test_first_dimension_takes_precedence_when_targets_conflict(caplog):
    rates = rake(
        GRID[[0, 3]], np.array([100.0, 100]), [np.array([3.0, 1]), np.ones(2)], 80, 1
    )
    assert rates == pytest.approx([0.6, 0.2]) and "cannot all be met" in caplog.text


def test_sample_meets_all_targets_with_skewed_sources(spark):
    rng = Random(0)
    targets = {
        "source": {"hot": 1, "b": 1, None: 2},
        "lang": {"en": 3, "de": 1},
        "topic": {"x": 1, "y": 1},
    }
    values = [
        ["hot", "hot", "hot", "b", "rare", None],
        ["en", "de", "de", "unwanted"],
        ["x", "y", "y"],
    ]
    docs = [
        (doc_id, *map(rng.choice, values), rng.randrange(200))
        for doc_id in range(40_000)
    ]
    docs = create_local_df(spark, docs, SCHEMA)
    mixed_pdf = mix(docs, targets, budget_share=0.12).toPandas().fillna("rare")
    budget = 0.12 * mixed_pdf.n_tokens.sum()
    assert mixed_pdf.rate.between(0, 1).all() and set(mixed_pdf.copies) == {0, 1}
    for dimension, weights in targets.items():
        for value, weight in weights.items():
            group_pdf = mixed_pdf[mixed_pdf[dimension] == (value or "rare")]
            target_tokens = budget * weight / sum(weights.values())
            assert group_pdf.n_tokens @ group_pdf.rate == pytest.approx(target_tokens)
            assert group_pdf.n_tokens @ group_pdf.copies == pytest.approx(
                target_tokens, rel=0.08
            )

    resampled_df = mix(docs.repartition(3), targets, budget_share=0.12).where(
        "copies > 0"
    )
    assert {row.doc_id for row in resampled_df.collect()} == set(
        mixed_pdf.doc_id[mixed_pdf.copies > 0]
    )


def test_small_source_can_be_oversampled(spark):
    df = create_local_df(
        spark,
        [
            (0, "a", None, None, 10),
            (1, "b", None, None, 30),
            (2, "b", None, None, None),
        ],
        SCHEMA,
    )
    actual = collect_by_id(
        mix(df, {"source": {"a": 1, "b": 1}}, budget_share=1.5, max_copies=4)
    )
    assert [actual[doc_id]["copies"] for doc_id in range(3)] == [3, 1, 1]


def test_tempered_targets_assign_weight_to_every_value(spark):
    sizes = {None: 9, **{f"s{root}": root**2 for root in range(300)}}
    df = create_local_df(
        spark,
        [(doc_id, name, "en", "x", sizes[name]) for doc_id, name in enumerate(sizes)],
        SCHEMA,
    )
    weights = dict(tempered_targets(df, ["source"])["source"].collect())
    assert weights == {name: size**0.5 for name, size in sizes.items()}


def test_small_source_among_many_is_fully_sampled(spark, either_raking):
    sizes = [10_000] + [1_000_000] * 200
    df = create_local_df(
        spark,
        [(doc_id, f"s{doc_id}", "en", "x", size) for doc_id, size in enumerate(sizes)],
        SCHEMA,
    )
    small_source_rate, *large_source_rates = (
        row.rate for row in mix(df, tempered_targets(df)).orderBy("doc_id").collect()
    )
    assert small_source_rate == 1 and large_source_rates == pytest.approx(
        [(sum(sizes) / 2 - 10_000) / 200_000_000] * 200
    )


def test_high_cardinality_dimensions_meet_all_targets(spark):
    rng = Random(0)
    cardinalities = {"source": 400, "lang": 150, "topic": 120}
    docs = [
        (
            n,
            *(str(rng.randrange(k)) for k in cardinalities.values()),
            rng.randrange(200),
        )
        for n in range(10_000)
    ]
    docs = create_local_df(spark, docs, SCHEMA)
    mixed_pdf = mix(docs, tempered_targets(docs), budget_share=0.2).toPandas()
    for dimension in cardinalities:
        weights = mixed_pdf.groupby(dimension).n_tokens.sum() ** 0.5
        marginals = (
            (mixed_pdf.n_tokens * mixed_pdf.rate).groupby(mixed_pdf[dimension]).sum()
        )
        assert list(marginals) == pytest.approx(
            list(0.2 * mixed_pdf.n_tokens.sum() * weights / weights.sum())
        )


@pytest.mark.parametrize(
    "targets",
    [
        {"source": {"a": 2, "scarce": 1, None: 1}, "lang": {"en": 1, "de": 1}},
        {"source": {"a": 3, "b": 1}, "topic": {"x": 1, "y": 1}},
    ],
    ids=["agreeing", "contradicting"],
)
def test_distributed_raking_matches_in_memory_raking(
    spark, monkeypatch, caplog, targets
):
    cells = [
        ("a", "en", "x", 900),
        ("a", "de", "x", 400),
        ("a", "unwanted", "x", 70),
        ("b", "en", "y", 600),
    ]
    cells += [
        (None, "de", "y", 500),
        ("scarce", "en", "x", 1),
        ("scarce", "de", "y", 20),
        ("c", "de", None, None),
    ]
    df = create_local_df(
        spark, [(doc_id, *cell) for doc_id, cell in enumerate(cells)], SCHEMA
    )
    monkeypatch.setattr("tickloom.llm.mixing.MAX_SWEEPS", 4)
    monkeypatch.setattr("tickloom.llm.mixing.REPORTED_MISS", 1e-9)
    in_memory_result = mix(df, targets).toArrow()
    monkeypatch.setattr("tickloom.llm.mixing.LOCAL_CELLS", 0)
    assert_tables_equal(mix(df, targets), in_memory_result, tolerance=1e-12)
    in_memory_message, distributed_message = caplog.messages
    assert in_memory_message == distributed_message


def test_rejects_negative_weight(spark):
    with pytest.raises(ValueError, match="negative"):
        mix(
            create_local_df(spark, [(0, "a", "en", "x", 1)], SCHEMA),
            {"source": {"a": 1, "absent": -1}},
        )


def test_handles_messy_input(spark):
    docs, texts = make_messy_docs_df(
        spark, ["several longer words", "LONGER several words"]
    )
    actual = collect_by_id(sample_tempered_mixture(docs))
    assert {doc_id: row["n_tokens"] for doc_id, row in actual.items()} == {
        doc_id: len(split_words(text)) for doc_id, text in texts.items()
    }
    first_doc, second_doc, empty_doc, *_ = (actual[doc_id] for doc_id in texts)
    assert first_doc["topic"] == second_doc["topic"] and empty_doc["topic"] is None
    assert sum(
        row["n_tokens"] * (row["rate"] - 0.5) for row in actual.values()
    ) == pytest.approx(0, abs=1e-3)


def test_empty_input_and_empty_texts(spark):
    assert sample_tempered_mixture(make_docs_df(spark, [])).collect() == []
    assert [
        row.copies
        for row in sample_tempered_mixture(make_docs_df(spark, [None, ""])).collect()
    ] == [0, 0]

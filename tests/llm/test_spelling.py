import re
from collections import Counter
from itertools import combinations, pairwise, product
from random import Random

import pytest

from tests.llm.corpora import make_messy_docs_df, make_docs_df, split_words
from tickloom.functions.arrow import create_local_df
from tickloom.llm import spelling
from tickloom.llm.pivots import SLOTS, gram_slots, select_min_weight_disjoint, signature


def is_near(left, right):
    left, right = sorted([left, right], key=len)
    prefix_length = next(
        (pos for pos, (a, b) in enumerate(zip(left, right)) if a != b), len(left)
    )
    return (
        left != right
        and left[prefix_length + (len(left) == len(right)) :]
        == right[prefix_length + 1 :]
    )


def reference_variants(counts):
    neighbors = {
        word: [other for other in counts if is_near(word, other)] for word in counts
    }
    top_neighbor = {
        word: min(candidates, key=lambda other: (-counts[other], other))
        for word, candidates in neighbors.items()
        if candidates
    }
    forms = {
        word: form
        for word, form in top_neighbor.items()
        if counts[form] >= 2 * counts[word]
    }

    def find_root(word):
        return find_root(forms[word]) if word in forms else word

    return {
        (w, forms.get(w), find_root(w), n, len(neighbors[w]), counts.get(forms.get(w)))
        for w, n in counts.items()
    }


def collect_variant_groups(words_df):
    rows = spelling.group_variants(words_df).collect()
    assert len(rows) == len(set(rows))
    return set(map(tuple, rows))


def test_pivots_are_min_weight_disjoint_bigrams():
    rng = Random(0)
    for _ in range(300):
        weights = {pos: rng.random() for pos in sorted(rng.sample(range(10), 7))}
        for count in (1, 2, 3):
            candidates = [
                positions
                for positions in combinations(weights, count)
                if all(b - a >= 2 for a, b in pairwise(positions))
            ]
            expected = min(
                candidates, key=lambda positions: sum(map(weights.get, positions))
            )
            assert select_min_weight_disjoint(
                list(weights), list(weights.values()), count
            ) == list(expected)


@pytest.mark.parametrize("seed", range(4))
def test_pivot_matches_prefix_bigram_at_edit_distance_one(seed):
    # A two-letter alphabet maximizes repeated bigrams, and using few ranks forces ties between distinct bigrams.
    ranks = Random(seed).choices(range(4), k=SLOTS)
    words = [
        "".join(letters)
        for length in (4, 5, 6, 7)
        for letters in product("ab", repeat=length)
    ]
    signatures = {word: signature(word, ranks, ranks) for word in words}
    for left, right in product(words, words):
        if signatures[left].last <= signatures[right].last and is_near(left, right):
            (first, second), prefix, shift = (
                signatures[left].pivots,
                signatures[right].prefix,
                len(right) - len(left),
            )
            first_pivot_matches = (
                first in prefix and left[: first + 2] == right[: first + 2]
            )
            assert first_pivot_matches or (
                second + shift in prefix and left[second:] == right[second + shift :]
            )


def test_prefix_contains_rarest_bigrams():
    counts = [100] * SLOTS
    for bigram, count in {"qx": 1, "xz": 2, "kj": 5}.items():
        counts[gram_slots(bigram)[0]] = count
    assert signature("aaqxzaakja", counts, counts)[:2] == ([2, 3, 7], [2, 7])


@pytest.mark.parametrize("cell_pivots", [64, 2], ids=["whole_cells", "halved_cells"])
def test_variants_match_all_pairs_comparison(spark, monkeypatch, cell_pivots):
    monkeypatch.setattr(spelling, "CELL_PIVOTS", cell_pivots)
    rng = Random(1)
    words = {"".join(rng.choices("abé", k=rng.randint(4, 8))) for _ in range(700)}
    words |= {f"samestart{a}{b}" for a, b in product("cdefgh😀Ā", repeat=2)}
    counts = {word: 2 ** rng.randrange(9) for word in sorted(words)}
    expected = reference_variants(counts)
    assert sum(form not in (None, root) for _, form, root, *_ in expected) > 50
    assert (
        collect_variant_groups(
            create_local_df(spark, counts.items(), "word string, n long")
        )
        == expected
    )


def test_variants_match_reference_on_messy_input(spark):
    long_word = "abcdefghij" * 3_000
    texts = [
        "Colour COLOUR colour; colours,colours4colours",
        "color " * 6,
        "ÉTAGE Étage Étage étage×2 " * 3,
    ]
    docs, texts_by_id = make_messy_docs_df(
        spark,
        [
            *texts,
            f"{long_word} " * 6 + f"{long_word[:-7]}{long_word[-6:]} " * 3,
            "twice twice",
        ],
    )
    words_per_doc = (
        re.findall("[a-zÀ-ÿ]{5,}", " ".join(split_words(text, lower=True)))
        for text in texts_by_id.values()
    )
    counts = {
        word: n
        for word, n in Counter(
            word for doc_words in words_per_doc for word in doc_words
        ).items()
        if n >= 3
    }
    actual = collect_variant_groups(spelling.vocabulary(spelling.extract_words(docs)))
    assert actual == reference_variants(counts) and len(actual) == 7
    assert {
        ("colour", "color", "color", 3, 2, 6),
        ("colours", None, "colours", 3, 1, None),
    } < actual


def test_drops_invalid_rows_and_sums_duplicate_word_counts(spark):
    rows = [
        ("house", 2),
        ("house", 2),
        ("mouse", 2),
        ("louse", None),
        ("douse", 0),
        (None, 9),
        ("use", 9),
    ]
    words_df = create_local_df(
        spark,
        [(*row, "x", "y") for row in rows],
        "word string, n int, form string, cell string",
    )
    assert collect_variant_groups(words_df) == reference_variants(
        {"house": 4, "mouse": 2}
    )
    with pytest.raises(ValueError, match="more frequent"):
        spelling.group_variants(words_df, dominance=1)


def test_empty_input(spark):
    variants_df = spelling.group_variants(
        spelling.vocabulary(spelling.extract_words(make_docs_df(spark, [])))
    )
    assert (
        variants_df.columns == ["word", "form", "root", "n", "n_near", "form_n"]
        and variants_df.isEmpty()
    )

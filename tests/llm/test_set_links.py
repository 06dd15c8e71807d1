import pytest

from tickloom.llm import set_links

SIZE = 3_000


@pytest.mark.parametrize("strangers", [0, 2])
def test_large_near_duplicate_group_needs_about_one_comparison_per_set(
    spark, monkeypatch, strangers
):
    # All sets share one signature. The first `strangers` sets share no tokens with the near-duplicates that follow.
    postings = spark.range(SIZE).selectExpr(
        "struct(0L AS major, id AS minor) AS id", "7L AS signature"
    )
    tokens_expr = f"IF(id.minor < {strangers}, array(-id.minor), array_append(sequence(1L, 30L), -id.minor)) AS tokens"
    captured_tiles = []
    original_tiles = set_links._tiles
    monkeypatch.setattr(
        set_links,
        "_tiles",
        lambda *args: captured_tiles.append(original_tiles(*args)) or captured_tiles[0],
    )

    links = set_links.find_verified_links(
        postings,
        lambda sets_df: sets_df.selectExpr("*", tokens_expr),
        80,
        tile_tokens=30_000,
    )
    actual = sorted(links.selectExpr("later.minor", "earlier.minor").collect())
    assert actual == [(later_id, strangers) for later_id in range(strangers + 1, SIZE)]
    assert captured_tiles[0].count() < 1.1 * SIZE

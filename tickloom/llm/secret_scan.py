"""Detect leaked credentials, using owner counts to distinguish them from example values.

An example key from documentation appears under many unrelated owners, while a leaked key belongs to a single owner no
matter how often it is copied. Candidates are therefore counted across the whole corpus. Counts are keyed by digest, so
plaintext credentials are never shuffled or written.
"""

from __future__ import annotations

from hashlib import sha256
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.formulas import with_columns, aggregate_by
from tickloom.llm.corpus import materialize, staged, texts
from tickloom.llm.parcels import Batches
from tickloom.llm.secret_patterns import (
    BASE_KINDS,
    KINDS,
    PATTERNS,
    candidates,
    looks_live,
)

# An example value has at least EXAMPLE_OWNERS owners, each with less than OWNING_PERCENT percent of its repositories.
EXAMPLE_OWNERS, OWNING_PERCENT = 3, 80
CANDIDATE_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "digest": pa.binary(),
        "looks_live": pa.bool_(),
    }
)
SCAN_SCHEMA = """doc_id long, owner string, repository string,
    found array<struct<kind: string, start: long, end: long, digest: binary, looks_live: boolean>>"""


def scan_candidates(docs: DataFrame, owner: str, repository: str) -> DataFrame:
    """Scan each document's full text and return its ``owner``, ``repository`` and candidate secrets (``found``)."""

    def extract_candidates(text: str, kind_mask: np.ndarray) -> list[tuple]:
        matches = candidates(text, compress(KINDS, kind_mask))
        return [
            (*span, sha256(value.encode()).digest(), looks_live(value))
            for *span, value in matches
        ]

    def scan_batches(batches: Batches) -> Batches:
        for batch in batches:
            # Prefilter with RE2, which quickly reports whether a pattern matches but does not return offsets.
            mask = np.column_stack(
                [
                    pc.match_substring_regex(batch["text"], pattern)
                    for pattern in PATTERNS.values()
                ]
            )
            results = [[]] * len(batch)
            for row in np.flatnonzero(mask.any(axis=1)):
                results[row] = extract_candidates(batch["text"][row].as_py(), mask[row])
            yield batch.drop_columns("text").append_column(
                "found", pa.array(results, pa.list_(CANDIDATE_TYPE))
            )

    ownership_cols = F.col(owner).cast("string").alias("owner"), F.col(repository).cast(
        "string"
    ).alias("repository")
    return texts(docs, *ownership_cols).mapInArrow(scan_batches, SCAN_SCHEMA)


def aggregate_ownership(scan_df: DataFrame) -> DataFrame:
    """Count distinct owners and repositories per ``digest``; ``most_repositories`` is the maximum for any one owner.

    Each step is partially aggregated before its shuffle, so heavily skewed values and owners are safe.
    """
    ownership_df = scan_df.selectExpr(
        "explode(found.digest) AS digest", "owner", "repository"
    ).distinct()
    return aggregate_by(
        aggregate_by(ownership_df, ["digest", "owner"], repositories="count(1)"),
        ["digest"],
        n_owners="count(1)",
        n_repositories="sum(repositories)",
        most_repositories="max(repositories)",
    )


@staged
def find_secrets(
    docs: DataFrame,
    owner: str = "source",
    repository: str = "doc_id",
    example_owners: int = EXAMPLE_OWNERS,
    owning_percent: int = OWNING_PERCENT,
) -> DataFrame:
    """Return each document's ``doc_id`` and secret ``spans``, sorted by start offset and then by ``KINDS`` order.

    ``owner`` and ``repository`` are column names. Each span has ``kind``, ``start`` and ``end`` (code points, end
    exclusive), the SHA-256 ``digest`` of its value, that value's ``n_owners`` and ``n_repositories``, and a
    ``verdict``: *example* if the value is spread across owners, otherwise *live* if it passes ``looks_live``, otherwise
    *placeholder*. ``BASE_KINDS`` matches are always reported; other kinds are reported only when live. Use
    ``pii.redacted`` to redact the spans.

    Texts are scanned in full regardless of length; null or empty texts have no spans. Null owners count as one owner,
    and an owner's null repositories as one repository, so missing metadata never hides a leak. Rows with a null ID are
    dropped, duplicate IDs count as one document, and other columns are ignored. Empty input produces empty output.
    """
    scan_df = materialize(scan_candidates(docs, owner, repository))
    is_example = f"n_owners >= {example_owners} AND 100 * most_repositories < {owning_percent} * n_repositories"
    classified_df = with_columns(
        scan_df.selectExpr("doc_id", "inline(found)").join(
            materialize(aggregate_ownership(scan_df)), "digest"
        ),
        verdict=f"CASE WHEN {is_example} THEN 'example' WHEN looks_live THEN 'live' ELSE 'placeholder' END",
        kind_no=f"array_position(array{KINDS}, kind)",
    )
    span_expr = "struct(kind, start, end, lower(hex(digest)) AS digest, n_owners, n_repositories, verdict)"
    reported_expr = f"IF(kind IN {BASE_KINDS} OR verdict = 'live', struct(start, kind_no, {span_expr} AS span), NULL)"
    spans_df = aggregate_by(
        classified_df,
        ["doc_id"],
        spans=f"sort_array(collect_list({reported_expr})).span",
    )
    return spans_df.unionByName(
        scan_df.filter("size(found) = 0").selectExpr("doc_id", "array() AS spans")
    )

"""All credentials in this module are fake test values."""

import hashlib
import re
from random import Random

import pytest

from tests.llm.corpora import collect_by_id, make_messy_docs_df, make_docs_df
from tickloom.functions.arrow import create_local_df
from tickloom.llm.pii import redacted
from tickloom.llm.secret_patterns import BASE_KINDS, candidates, looks_live
from tickloom.llm.secret_scan import find_secrets

TOKEN = "q7Zk2Vx9Lm4Tb8Rw1Ny6Hc3J"
OTHER_TOKEN = "Z0pL5mX8cV2bN7qW4eR9tY1u"


def reference_secret_spans(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *match.span())
        for match in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(match[2]) >= 6
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 20
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_span_verdicts(spark, records):
    rows = [(doc_id, *record) for doc_id, record in enumerate(records)]
    docs = create_local_df(
        spark, rows, "doc_id long, text string, account string, project string"
    )
    findings = collect_by_id(find_secrets(docs, "account", "project"))
    fields = ("kind", "verdict", "n_owners", "n_repositories")
    return [
        [tuple(map(span.get, fields)) for span in findings[doc_id]["spans"]]
        for doc_id in range(len(rows))
    ]


def test_base_spans_match_reference_on_messy_input(spark):
    fragments = [
        "token",
        "API_KEY",
        "ſecret",
        "toKen",
        "passwd",
        "=",
        ":",
        " ",
        '"',
        "AKIA",
        "ABCD1234",
        "0a1b2c3d4e5f",
    ]
    fragments, rng = [
        *fragments,
        "0a1b2c3d4e5f" * 2,
        "abc",
        "😀",
        "\n",
        "token=",
        "AKIA" + "7" * 15,
    ], Random(0)
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(300)]
    docs, texts_by_id = make_messy_docs_df(
        spark,
        [*texts, "é " * 1_000_000 + "secret: at-the-very-end", "token" + " " * 50_000],
    )
    findings = collect_by_id(find_secrets(docs))
    assert findings.keys() == texts_by_id.keys()
    for doc_id, text in texts_by_id.items():
        spans = [
            (span["kind"], span["start"], span["end"])
            for span in findings[doc_id]["spans"]
        ]
        assert [
            span for span in spans if span[0] in BASE_KINDS
        ] == reference_secret_spans(text)
    assert {span["kind"] for row in findings.values() for span in row["spans"]} >= set(
        BASE_KINDS
    )


def test_example_verdict_depends_on_distinct_owners_not_occurrences(spark):
    multi_owner_rows = [(f"key {TOKEN}", owner, "app") for owner in "abc"] + [
        (f"token = {TOKEN}", "d", "app")
    ]
    single_owner_rows = [(f"key {OTHER_TOKEN}", "a", f"app{i // 2}") for i in range(60)]
    verdicts = collect_span_verdicts(spark, multi_owner_rows + single_owner_rows)
    assert verdicts[:4] == [[], [], [], [("assign", "example", 4, 4)]]
    assert verdicts[4:] == [[("random", "live", 1, 30)]] * 60


def test_secret_stays_live_with_few_forks_or_null_owners(spark):
    forked_rows = [(TOKEN, "a", f"app{i}") for i in range(8)] + [
        (TOKEN, owner, "fork") for owner in "bc"
    ]
    null_owner_rows = [
        (OTHER_TOKEN, None, project) for project in ("x", "y", "z", None, None)
    ]
    verdicts = collect_span_verdicts(
        spark,
        [
            *forked_rows,
            *null_owner_rows,
            ("password: changeme", "a", "app"),
            ("secret=aaaaaaaa", None, None),
        ],
    )
    assert (
        verdicts[:15]
        == [[("random", "live", 3, 10)]] * 10 + [[("random", "live", 1, 4)]] * 5
    )
    assert verdicts[15:] == [[("assign", "placeholder", 1, 1)]] * 2


@pytest.mark.parametrize(
    ("text", "kinds"),
    [
        ("see db://admin:Tr0ub4dor3@host/shop", ["url"]),
        ("see db://admin:${DB_PASS}@host and http://host:8080/a@b", []),
        (f"Authorization: Bearer {TOKEN}", ["bearer"]),
        (f"use glpat-{TOKEN}", ["prefixed"]),
        (f"api_key: '{TOKEN}'", ["assign"]),
        (
            "donaudampfschifffahrtsgesellschaft AbstractSingletonProxyFactoryBean2 usr/local/lib/python3/site",
            [],
        ),
        ("1b4e28ba-2fa1-4d3b-a3f5-e1f9b5a7c3d2 and 4111-1111-1111-1111-2024", []),
    ],
)
def test_detects_live_candidates(text, kinds):
    assert [
        candidate.kind for candidate in candidates(text) if looks_live(candidate.value)
    ] == kinds


def test_spans_include_digest_and_can_be_redacted(spark):
    docs = make_docs_df(spark, [f"😀 {TOKEN}."])
    findings_df = find_secrets(docs)
    (row,) = (
        docs.join(findings_df, "doc_id")
        .select("spans", redacted(docs.text, findings_df.spans))
        .collect()
    )
    assert (
        row.spans[0].digest == hashlib.sha256(TOKEN.encode()).hexdigest()
        and row[1] == "😀 [random]."
    )


def test_empty_input(spark):
    findings_df = find_secrets(make_docs_df(spark, []))
    assert findings_df.columns == ["doc_id", "spans"] and findings_df.isEmpty()

"""PII detection using regex patterns, plus a semi-Markov conditional random field (CRF) for entities they miss."""

from __future__ import annotations

import re
import string
from collections.abc import Iterable, Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.arrays import slice_text_batches
from tickloom.llm.corpus import texts
from tickloom.llm.parcels import Batches
from tickloom.llm.pii_examples import Example, synthetic_examples
from tickloom.llm.pii_features import FEATURE_BITS, MAX_TOKENS, Tokens, luhn_sum
from tickloom.llm.semi_markov import Lattice, Segment, SemiMarkovField, train

PATTERN_KINDS = ("email", "ip", "card", "phone")
KINDS = (*PATTERN_KINDS, "national_id", "iban", "name", "address", "birth_date")
Span = tuple[str, int, int]

LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

EXAMPLES, BATCH_EXAMPLES = 12_000, 32
SPAN_TYPE = pa.struct(
    [
        ("kind", pa.string()),
        ("start", pa.int64()),
        ("end", pa.int64()),
        ("by_pattern", pa.bool_()),
    ]
)


def find_pattern_spans(text: str) -> Iterator[Span]:
    """Yield each kind's leftmost non-overlapping matches, skipping those that fail validation. Runs in linear time."""
    last_email_end = last_at_pos = 0
    for match in DOMAIN.finditer(text):
        # Scan backwards from the @ sign to avoid retrying the match at every character of a long word.
        left = max(last_email_end, last_at_pos)
        start = left + len(text[left : match.start()].rstrip(LOCAL_PART_CHARS))
        last_at_pos = match.start()
        if start < match.start():
            last_email_end = match.end()
            yield "email", start, last_email_end
    for match in IP.finditer(text):
        if all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in match[0].split(".")):
            yield "ip", *match.span()
    for match in CARD.finditer(text):
        digits = re.sub("[^0-9]", "", match[0])
        if 14 <= len(digits) <= 19 and luhn_sum(digits) % 10 == 0:
            yield "card", *match.span()
    for match in PHONE.finditer(text):
        if 10 <= sum(map(str.isdigit, match[0])) <= 15:
            yield "phone", *match.span()


def fit_tagger(examples: Iterable[Example] | None = None) -> SemiMarkovField:
    """Train the tagger for one epoch on short labelled texts (``pii_examples.synthetic_examples`` by default).

    Each entity must align with token boundaries and span at most ``MAX_TOKENS`` tokens.
    """

    def iter_batches(
        example_iter: Iterator[Example],
    ) -> Iterator[tuple[Lattice, np.ndarray, list[Segment]]]:
        while batch := list(islice(example_iter, BATCH_EXAMPLES)):
            tokens = Tokens.of([text for text, _ in batch])
            segments = []
            for first, last, (text, entities) in zip(
                tokens.bounds, tokens.bounds[1:], batch
            ):
                starts = tokens.starts[first:last].tolist()
                ends = tokens.ends[first:last].tolist()
                for kind, start, end in entities:
                    if (
                        start not in starts
                        or end not in ends
                        or ends.index(end) - starts.index(start) >= MAX_TOKENS
                    ):
                        raise ValueError(
                            f"The {kind} at {start} is not a run of at most {MAX_TOKENS} tokens"
                        )
                    segments.append(
                        (
                            first + starts.index(start),
                            first + ends.index(end) + 1,
                            KINDS.index(kind),
                        )
                    )
            yield tokens.lattice(), tokens.bounds, segments

    examples = synthetic_examples(EXAMPLES) if examples is None else examples
    non_blank_examples = (example for example in examples if example[0].strip())
    return train(
        SemiMarkovField.untrained(1 << FEATURE_BITS, len(KINDS)),
        iter_batches(non_blank_examples),
    )


def predict_spans(
    model: SemiMarkovField, documents: Sequence[str] | pa.Array
) -> list[list[Span]]:
    """Return the entity spans in the highest-scoring segmentation of each full document."""
    tokens = Tokens.of(documents)
    spans_by_doc = [[] for _ in range(len(documents))]
    for start, end, kind in model.best_segments(tokens.promising(model)):
        span = KINDS[kind], int(tokens.starts[start]), int(tokens.ends[end - 1])
        spans_by_doc[tokens.bounds.searchsorted(start, "right") - 1].append(span)
    return spans_by_doc


def _combine_spans(
    text: str, predicted_spans: list[Span]
) -> list[tuple[str, int, int, bool]]:
    spans = [(*span, True) for span in find_pattern_spans(text)]
    is_covered = np.zeros(len(text), bool)
    for _, start, end, _ in spans:
        is_covered[start:end] = True
    spans += [
        (kind, start, end, False)
        for kind, start, end in predicted_spans
        if not is_covered[start:end].any()
    ]
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


def find_personal_data(docs: DataFrame, model: SemiMarkovField) -> DataFrame:
    """Detect PII and return ``doc_id`` and ``spans`` for each document.

    Each span has ``kind``, ``start``, ``end`` (code points, exclusive) and ``by_pattern``. The result includes every
    match from ``find_pattern_spans``, even where two kinds overlap, plus the model predictions that overlap no match.
    Spans are sorted by start, then in ``KINDS`` order. The model scores every span regardless of text length, and no
    shuffle is needed.

    Null or empty texts have no spans. Rows with a null id are dropped, duplicate ids count as one document, other
    columns are ignored, and empty input returns an empty result.
    """
    broadcast_params = docs.sparkSession.sparkContext.broadcast(
        (model.weights, model.transitions)
    )

    def detect_spans(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            spans = predict_spans(
                SemiMarkovField(*broadcast_params.value), batch["text"]
            )
            # Prefilter: every pattern requires a digit or an @ sign.
            has_digit_or_at = np.asarray(
                pc.match_substring_regex(batch["text"], "[0-9@]")
            )
            for row in np.flatnonzero(has_digit_or_at | list(map(bool, spans))):
                spans[row] = _combine_spans(batch["text"][row].as_py(), spans[row])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "spans": pa.array(spans, pa.list_(SPAN_TYPE)),
                }
            )

    schema = "doc_id long, spans array<struct<kind: string, start: long, end: long, by_pattern: boolean>>"
    return texts(docs).mapInArrow(detect_spans, schema)


def redacted(text: Column, spans: Column) -> Column:
    """Replace each span with a placeholder for its kind, such as ``[email]``, in time linear in the text length.

    Overlapping spans are fully redacted. Null text stays null, and text with null spans is returned unchanged.
    """

    def redact(text_array: pa.Array, spans_array: pa.Array) -> pa.Array:
        return pa.array(
            map(_redact, text_array.to_pylist(), spans_array.to_pylist()), pa.string()
        )

    return F.arrow_udf(redact, "string")(text, spans)


def _redact(text: str | None, spans: list[dict] | None) -> str | None:
    if not text or not spans:
        return text
    parts, cursor = [], 0
    for span in spans:
        parts += [text[cursor : span["start"]], f"[{span['kind']}]"]
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])

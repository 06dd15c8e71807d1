"""Tokenization and span-level features for PII detection.

Features are delexicalized: a token is represented by its shape, or by its role if it is a cue word. A model therefore
transfers to any language that formats numbers and addresses the same way.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tickloom.llm.arrays import (
    to_binary_column,
    lengths_to_offsets,
    flatten_binary,
    offsets_to_segment_ids,
)
from tickloom.llm.semi_markov import PRIOR, Lattice, SemiMarkovField
from tickloom.llm.words import GOLDEN, chain

MAX_TOKENS = 16
FEATURE_BITS = 18
CONTEXT = 3
TOKENS_AT_ONCE = 1 << 18
# Scores are summed in float32, so comparing a bound with the score floor needs a tolerance for rounding error.
MARGIN = 1e-3
# Character classes. A token is a run of the last three classes or a single MARK (which includes the line feed).
SPACE, MARK, SMALL, CAPITAL, OTHER = range(5)

# Cue words that precede or are part of PII, grouped by role.
CUES = {
    "title": "mr mrs ms miss dr prof herr frau monsieur madame señor señora",
    "naming": "name dear signed",
    "birth": "born birth birthday dob",
    "street": "street road avenue lane drive boulevard",
    "month": "january february march april may june july august september october november december",
    "at": "at",
    "dot": "dot",
}
ROLES = {word: role for role, words in CUES.items() for word in words.split()}
ROLE_BITS = {role: 1 << bit for bit, role in enumerate(CUES)}
# Punctuation that indicates a span's kind regardless of its position in the span.
PUNCTUATION_BITS = {char: 1 << bit for bit, char in enumerate("@.,[(\n")}
ATTRIBUTES = [
    "shape",
    "outline",
    "mark",
    "role",
    "sign",
    "digits",
    "letters",
    "large",
    "even_sum",
    "odd_sum",
]
SPAN_FEATURES = [
    "shape",
    "outline",
    "marks",
    "roles",
    "signs",
    "digits",
    "letters",
    "large",
    "even_sum",
    "odd_sum",
]
# The padding token, followed by placeholders for all ordinary lowercase and capitalized words.
PLACEHOLDER_TOKENS = ["", "word", "Word"]

SpanFeatures = dict[str, np.ndarray]


def luhn_sum(digits: str) -> int:
    """Return the Luhn checksum of a digit string, which is a multiple of ten for valid numbers."""
    return sum(
        sum(divmod(int(digit) << pos % 2, 10))
        for pos, digit in enumerate(reversed(digits))
    )


def _token_attributes(token: str) -> tuple[int, ...]:
    role = ROLES.get(token.lower())
    digits = token if token.isascii() and token.isdigit() else ""
    if digits:
        shape, outline = f"number {min(len(token), 20)}", "number"
    elif token.isalpha():
        outline = (
            "letter"
            if len(token) == 1 and token.isupper()
            else "capital" if token.istitle() else "word"
        )
        shape = outline = role or outline
    elif token.isalnum():
        shape = (
            "code "
            + re.sub(r"\D", "a", re.sub(r"\d", "0", token[:5]))
            + "+" * (len(token) > 4) * (len(token) < 35)
        )
        outline = "code"
    else:
        shape = outline = token
    hashes = [
        xxhash.xxh64_intdigest(name.encode(errors="replace"))
        for name in (shape, outline)
    ]
    exceeds_octet = len(digits) > 3 or int(digits or 0) > 255
    checksums = luhn_sum(digits[-20:]), luhn_sum(digits[-20:] + "0")
    is_mark = not token.isalnum()
    has_letters = token.isalnum() and not digits
    return (
        *hashes,
        is_mark,
        ROLE_BITS.get(role, 0),
        PUNCTUATION_BITS.get(token, 0),
        len(digits),
        has_letters,
        exceeds_octet,
        *checksums,
    )


def _char_class(char: str) -> int:
    if not char.isalnum():
        return SPACE if char.isspace() and char != "\n" else MARK
    return (
        OTHER
        if not char.isalpha()
        else SMALL if char.islower() else CAPITAL if char.isupper() else OTHER
    )


def _factorize(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode ``keys``, returning each key's integer code and the index of one occurrence of each code."""
    encoded = pa.array(keys).dictionary_encode()
    codes = encoded.indices.to_numpy().astype(np.int64)
    unique_idx = np.empty(len(encoded.dictionary), np.int64)
    unique_idx[codes] = np.arange(len(keys))
    return codes, unique_idx


@dataclass(frozen=True)
class Tokens:
    """The concatenated tokens of a batch of passages, with padding before each passage and after the last.

    Tokens with identical features share a type id, which indexes the arrays in ``attributes``.
    """

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    types: np.ndarray
    attributes: SpanFeatures

    @classmethod
    def of(cls, passages: Sequence[str] | pa.Array) -> Tokens:
        """Tokenize passages into alphanumeric runs, line feeds and individual symbols."""
        passages = (
            passages
            if isinstance(passages, pa.Array)
            else pa.array(passages, pa.string())
        )
        data = flatten_binary(passages)[0]
        passage_offsets = lengths_to_offsets(pc.utf8_length(passages).to_numpy())
        code_points = np.frombuffer(
            data.tobytes().decode().encode("utf-32-le"), np.uint32
        )
        class_lookup = np.bincount(code_points, minlength=1).astype(bool).view(np.uint8)
        class_lookup[class_lookup > 0] = [
            _char_class(chr(code_point)) for code_point in np.flatnonzero(class_lookup)
        ]
        classes = class_lookup[code_points]
        continues_token = np.zeros(len(code_points) + 1, bool)
        continues_token[1:-1] = (classes[1:] > MARK) & (classes[:-1] > MARK)
        continues_token[passage_offsets] = False
        starts = np.flatnonzero((classes > SPACE) > continues_token[:-1])
        ends = np.flatnonzero((classes > SPACE) > continues_token[1:]) + 1

        byte_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        tokens_and_gaps = to_binary_column(
            data, np.append(byte_offsets[np.column_stack([starts, ends])], len(data))
        )
        token_texts = tokens_and_gaps.take(2 * np.arange(len(starts))).view(pa.string())
        first_class = classes[starts]
        is_plain = (first_class == SMALL) | (
            (first_class == CAPITAL) & (ends - starts > 1)
        )
        is_plain[
            starts.searchsorted(
                np.flatnonzero(continues_token[:-1] & (classes > SMALL)), "right"
            )
            - 1
        ] = False
        special_idx = np.flatnonzero(
            is_plain
            <= np.asarray(pc.is_in(pc.utf8_lower(token_texts), pa.array(list(ROLES))))
        )
        encoded = token_texts.take(special_idx).dictionary_encode()
        token_ids = first_class.astype(np.int64) - MARK
        token_ids[special_idx] = len(PLACEHOLDER_TOKENS) + encoded.indices.to_numpy()
        vocabulary = PLACEHOLDER_TOKENS + encoded.dictionary.to_pylist()
        type_by_attrs = {}
        types = [
            type_by_attrs.setdefault(_token_attributes(token), len(type_by_attrs))
            for token in vocabulary
        ]
        attributes = dict(
            zip(
                ATTRIBUTES, np.array(list(type_by_attrs), np.uint64).T.repeat(2, axis=1)
            )
        )
        attributes["spaced"] = np.tile(np.uint64([0, 1]), len(type_by_attrs))

        bounds = starts.searchsorted(passage_offsets)
        pad_idx = bounds.repeat(CONTEXT)
        base_offsets = passage_offsets[offsets_to_segment_ids(bounds)]
        starts = np.insert(starts - base_offsets, pad_idx, -1)
        ends = np.insert(ends - base_offsets, pad_idx, -1)
        types = 2 * np.insert(np.take(types, token_ids), pad_idx, 0) + (
            (starts != np.roll(ends, 1)) | (starts < 0)
        )
        return cls(
            starts, ends, bounds + CONTEXT * np.arange(len(bounds)), types, attributes
        )

    def lattice(self) -> Lattice:
        """Build the lattice of all spans of up to ``MAX_TOKENS`` tokens that lie within a single passage."""
        starts = np.flatnonzero(self.starts >= 0)
        span = dict.fromkeys(SPAN_FEATURES, np.zeros(len(starts), np.uint64))
        parts = []
        for extent in range(MAX_TOKENS):
            in_passage = self.starts[starts + extent] >= 0
            starts = starts[in_passage]
            span = self._extend(span, in_passage, starts, extent)
            features = [
                self._inner(span, starts, extent),
                self._before(starts),
                self._after(starts + extent + 1),
            ]
            parts.append((starts, np.full(len(starts), extent), np.hstack(features)))
        return Lattice(*map(np.concatenate, zip(*parts)))

    def promising(self, model: SemiMarkovField) -> Iterator[Lattice]:
        """Yield the ``lattice`` in chunks, pruned to spans that score above the model's floor for at least one kind.

        Every span is scored, but the work is shared across identical token type sequences and identical contexts,
        both of which have low cardinality in text. Spans are first pruned by an upper bound: the sum of their maximum
        inner, left-context and right-context scores.
        """
        for offset in range(0, len(self.starts), TOKENS_AT_ONCE):
            if len(
                starts := offset
                + np.flatnonzero(self.starts[offset : offset + TOKENS_AT_ONCE] >= 0)
            ):
                yield from self._promising(model, starts)

    def _promising(
        self, model: SemiMarkovField, starts: np.ndarray
    ) -> Iterator[Lattice]:
        num_types = len(self.attributes["shape"])
        threshold = model.floor - PRIOR - MARGIN
        # A trigram of token types determines the left context of its last token and the right context of its first.
        window_start = starts[0] - 2
        window_end = min(starts[-1] + MAX_TOKENS + 2, len(self.types))
        window = self.types[window_start:window_end]
        trigram_ids, unique_idx = _factorize(
            _factorize(window[:-2] * num_types + window[1:-1])[0] * num_types
            + window[2:]
        )
        left_features = self._before(window_start + unique_idx + 2)
        right_features = self._after(window_start + unique_idx + 1)
        left_scores = model.summed(left_features)
        right_scores = model.summed(right_features)
        max_left = left_scores.max(axis=1)[trigram_ids]
        max_right = right_scores.max(axis=1)[trigram_ids]

        span_ids, unique_idx = _factorize(self._cues(starts))
        span = dict.fromkeys(SPAN_FEATURES, np.zeros(len(unique_idx), np.uint64))
        for extent in range(MAX_TOKENS):
            in_passage = self.starts[starts + extent] >= 0
            starts = starts[in_passage]
            prefix_ids = span_ids[in_passage]
            span_ids, unique_idx = _factorize(
                prefix_ids * num_types + self.types[starts + extent]
            )
            span = self._extend(
                span, prefix_ids[unique_idx], starts[unique_idx], extent
            )
            inner_scores = model.summed(
                inner_features := self._inner(span, starts[unique_idx], extent)
            )
            left = starts - window_start - 2
            right = starts - window_start + extent
            candidates = np.flatnonzero(
                inner_scores.max(axis=1)[span_ids] + max_left[left] + max_right[right]
                > threshold
            )
            inner = span_ids[candidates]
            left = trigram_ids[left[candidates]]
            right = trigram_ids[right[candidates]]
            if (
                keep_mask := (
                    inner_scores[inner] + left_scores[left] + right_scores[right]
                    > threshold
                ).any(axis=1)
            ).any():
                features = np.hstack(
                    [
                        inner_features[inner[keep_mask]],
                        left_features[left[keep_mask]],
                        right_features[right[keep_mask]],
                    ]
                )
                yield Lattice(
                    starts[candidates[keep_mask]],
                    np.full(len(features), extent),
                    features,
                )

    def _of(self, name: str, positions: np.ndarray) -> np.ndarray:
        return self.attributes[name][self.types[positions]]

    def _cues(self, starts: np.ndarray) -> np.ndarray:
        return np.bitwise_or.reduce(
            [self._of("role", starts - offset) for offset in range(1, CONTEXT + 1)]
        )

    def _extend(
        self,
        spans: SpanFeatures,
        selection: np.ndarray,
        starts: np.ndarray,
        extent: int,
    ) -> SpanFeatures:
        types = self.types[starts + extent]
        token = {name: values[types] for name, values in self.attributes.items()}
        return _extend_spans(
            {name: values[selection] for name, values in spans.items()}, token, extent
        )

    def _inner(self, span: SpanFeatures, starts: np.ndarray, extent: int) -> np.ndarray:
        length = np.uint64(extent)
        has_letters = span["letters"] > 0
        templates = [
            (span["shape"],),
            (span["outline"],),
            (span["outline"], self._cues(starts)),
            (span["marks"], has_letters, length),
            (span["marks"], has_letters, span["large"]),
            (span["roles"], length),
            (span["roles"], span["signs"], has_letters),
            (span["digits"], span["even_sum"] % 10 == 0, has_letters),
            (
                self._of("shape", starts),
                self._of("outline", starts + extent),
                span["roles"],
            ),
        ]
        return _hash_features(templates, 1)

    def _before(self, starts: np.ndarray) -> np.ndarray:
        outline, spaced = (
            [self._of(name, starts - offset) for offset in range(3)]
            for name in ("outline", "spaced")
        )
        return _hash_features(
            [
                (outline[1], spaced[0], outline[0]),
                (outline[2], spaced[1], outline[1], spaced[0]),
            ],
            10,
        )

    def _after(self, ends: np.ndarray) -> np.ndarray:
        outline, spaced = (
            [self._of(name, ends + offset) for offset in (-1, 0, 1)]
            for name in ("outline", "spaced")
        )
        return _hash_features(
            [
                (outline[0], spaced[1], outline[1]),
                (spaced[1], outline[1], spaced[2], outline[2]),
            ],
            12,
        )


def _hash_features(templates: Sequence[tuple], first_template_id: int) -> np.ndarray:
    """Return hashed feature indices, with one column per template."""
    features = np.empty((len(templates), len(templates[0][0])), np.int32)
    for template_id, (row, values) in enumerate(
        zip(features, templates), first_template_id
    ):
        hashes = np.full(len(row), template_id, np.uint64)
        for value in values:
            hashes = (hashes * GOLDEN ^ hashes >> 29) + value
        row[:] = hashes * GOLDEN >> 64 - FEATURE_BITS
    return features.T


def _extend_spans(span: SpanFeatures, token: SpanFeatures, extent: int) -> SpanFeatures:
    """Return the span features after appending one token to each span."""
    gap = token["spaced"] * np.uint64(extent > 0)
    flips_parity = token["digits"] & 1 == 1
    marks = chain(span["marks"], token["mark"] * token["shape"] + gap)
    return {
        "shape": chain(span["shape"], token["shape"] + gap),
        "outline": chain(span["outline"], token["outline"] + gap),
        "marks": np.where(token["mark"] | gap, marks, span["marks"]),
        "roles": span["roles"] | token["role"],
        "signs": span["signs"] | token["sign"],
        "large": span["large"] | token["large"],
        "digits": span["digits"] + token["digits"],
        "letters": span["letters"] + token["letters"],
        # Appending an odd number of digits flips which earlier digits the Luhn checksum doubles.
        "even_sum": np.where(flips_parity, span["odd_sum"], span["even_sum"])
        + token["even_sum"],
        "odd_sum": np.where(flips_parity, span["even_sum"], span["odd_sum"])
        + token["odd_sum"],
    }

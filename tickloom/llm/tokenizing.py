"""Encode full texts to token ids that exactly match the output of ``tokenizers`` or ``sentencepiece``."""

from __future__ import annotations

import hashlib
import itertools
import json
import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from importlib.metadata import version
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import SparkSession

from tickloom.llm.arrays import (
    to_binary_column,
    lengths_to_offsets,
    iter_balanced_slices,
    flatten_binary,
    ranges,
)
from tickloom.llm.words import LOW_BYTE_MASKS, chain, sliding_uint64

Encoder = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

TOKENIZER_LIBRARIES = {".json": "tokenizers", ".model": "sentencepiece"}
MEMO_SLOTS = 1 << 22
# Number of uint64 values per cache key. A key packs the word's bytes, with its length in the last byte.
INTS_PER_KEY = 3
MEMO_IDS = 1 << 23
ENCODE_BATCH_BYTES = 1 << 16

# Tokenizer pipeline steps that never let a token cross a word boundary.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
WORD_SPLITTERS = [
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {"Regex": WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
]
WORD_LOCAL_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
]
# In UTF-8, the second-to-last byte of every non-ASCII whitespace character is one of these.
UNICODE_SPACE_BYTES = [0x80, 0x81, 0x9A, 0xC2]


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Give the folder that holds {name}, or set TOKENIZER_DIR")
    return str(Path(folder, name))


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a vocabulary file, typically 1-2 MB.

    Encoding adds no BOS or EOS tokens and applies no truncation or padding. Special tokens within a text get the
    library's default handling.
    """

    library: str
    content: bytes

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        """Read a ``.json`` or ``.model`` file. The file does not need to exist on executors."""
        if Path(path).suffix not in TOKENIZER_LIBRARIES:
            raise ValueError(
                f"{path} is neither a tokenizers .json nor a sentencepiece .model file"
            )
        return cls(TOKENIZER_LIBRARIES[Path(path).suffix], Path(path).read_bytes())

    def digest(self) -> str:
        """Return a digest of the file contents and library version, since either can affect the token ids."""
        return hashlib.sha256(
            f"{self.library} {version(self.library)} ".encode() + self.content
        ).hexdigest()

    def shared_encoder(self, spark: SparkSession) -> Encoder:
        """Return a broadcast-backed ``encoder``. Each Python worker builds it once and reuses it across tasks."""
        broadcast = spark.sparkContext.broadcast({"file": (self.library, self.content)})

        def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
            if "encoder" not in broadcast.value:
                broadcast.value["encoder"] = Vocabulary(
                    *broadcast.value["file"]
                ).encoder()
            return broadcast.value["encoder"](texts)

        return encode

    def encoder(self) -> Encoder:
        """Build a function that encodes texts into a flat array of token ids and per-text offsets."""
        if self.library == "sentencepiece":
            processor = sentencepiece.SentencePieceProcessor(model_proto=self.content)
            return _make_batched_encoder(
                lambda texts: processor.encode(texts, num_threads=1)
            )
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = tokenizers.Tokenizer.from_buffer(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        encode = _make_batched_encoder(
            lambda texts: [
                encoded.ids
                for encoded in tokenizer.encode_batch_fast(
                    texts, add_special_tokens=False
                )
            ]
        )
        return (
            _WordTokenCache(encode)
            if _supports_per_word_encoding(json.loads(self.content))
            else encode
        )


def _make_batched_encoder(encode: Callable[[list[str]], list[list[int]]]) -> Encoder:
    """Wrap ``encode`` to run on small batches, limiting the size of the intermediate Python lists."""

    def encode_column(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, lengths = [np.empty(0, np.uint32)], []
        for start, end in iter_balanced_slices(
            flatten_binary(texts)[1], ENCODE_BATCH_BYTES
        ):
            encoded = encode(texts[start:end].to_numpy(zero_copy_only=False).tolist())
            ids.append(np.fromiter(itertools.chain.from_iterable(encoded), np.uint32))
            lengths += map(len, encoded)
        return np.concatenate(ids), lengths_to_offsets(np.array(lengths, np.int64))

    return encode_column


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return guaranteed token boundaries: whitespace after non-whitespace, or a comma or period after a letter."""
    space_offsets = np.flatnonzero((data[2:] == ord(" ")) | (data[2:] == ord("\n"))) + 2
    prev_bytes = data[space_offsets - 1]
    follows_non_space = prev_bytes > ord(" ")
    non_ascii = np.flatnonzero(prev_bytes >= 0x80)
    follows_non_space[non_ascii] = ~np.isin(
        data[space_offsets[non_ascii] - 2], UNICODE_SPACE_BYTES
    )
    punct_offsets = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
    prev_lower = data[punct_offsets - 1] | 0x20
    return np.concatenate(
        [
            space_offsets[follows_non_space],
            punct_offsets[(prev_lower >= ord("a")) & (prev_lower <= ord("z"))],
        ]
    )


def _supports_per_word_encoding(settings: dict) -> bool:
    """Return whether encoding word by word is known to produce the same ids as encoding the full text."""

    def flatten_steps(step: dict | None) -> list[dict]:
        return (
            (step.get("normalizers") or step.get("pretokenizers") or [step])
            if step
            else []
        )

    def matches_any(step: dict, specs: list[dict]) -> bool:
        return any(
            all(step.get(name) == value for name, value in spec.items())
            for spec in specs
        )

    def is_safe_added_token(token: dict) -> bool:
        prefixed_bytes = np.frombuffer(f"aa{token['content']}".encode(), np.uint8)
        has_match_flags = any(
            token[flag] for flag in ("lstrip", "rstrip", "single_word", "normalized")
        )
        return not has_match_flags and not len(_find_word_boundaries(prefixed_bytes))

    splitter, *later_steps = flatten_steps(settings.get("pre_tokenizer")) or [{}]
    return (
        matches_any(splitter, WORD_SPLITTERS)
        and all(
            matches_any(step, WORD_LOCAL_NORMALIZERS)
            for step in flatten_steps(settings.get("normalizer")) + later_steps
        )
        and all(map(is_safe_added_token, settings.get("added_tokens", [])))
        and not settings["model"].get("dropout")
    )


class _WordTokenCache:
    """Per-word token id cache. Most words in a corpus are hits, and only misses are sent to the tokenizer.

    The cache is direct-mapped, and lookups compare all of a word's bytes. Words too long for a key are not cached.
    Capacity is fixed: the cache is cleared when it fills up.
    """

    def __init__(self, encode: Encoder):
        self.encode = encode
        # Each slot holds a key, then a uint64 packing the offset (high 32 bits) and count (low 32 bits) of the word's ids.
        self.slots = np.zeros((MEMO_SLOTS, INTS_PER_KEY + 1), np.uint64)
        self.ids = np.empty(MEMO_IDS, np.uint32)
        self.used = 0

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self.used > MEMO_IDS:
            self.slots[:], self.ids, self.used = 0, np.empty(MEMO_IDS, np.uint32), 0
        data, text_offsets = flatten_binary(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = is_boundary[_find_word_boundaries(data)] = True
        word_offsets = np.flatnonzero(is_boundary)
        keys = _build_word_keys(data, word_offsets)
        is_cacheable = np.diff(word_offsets) < 8 * INTS_PER_KEY
        slots = reduce(chain, keys).view(np.int64) & (MEMO_SLOTS - 1)
        *cached_keys, packed_spans = self.slots.take(slots, axis=0).T
        misses = np.flatnonzero(
            ~reduce(np.logical_and, map(np.equal, cached_keys, keys), is_cacheable)
        )

        new_words = (
            to_binary_column(data, word_offsets).take(misses).dictionary_encode()
        )
        packed_spans[misses] = self._learn(new_words.dictionary.view(pa.string()))[
            new_words.indices.to_numpy()
        ]
        to_cache = misses[is_cacheable[misses]]
        self.slots[slots[to_cache]] = np.column_stack(
            [*keys[:, to_cache], packed_spans[to_cache]]
        )
        starts = (packed_spans >> 32).view(np.int64)
        lengths = (packed_spans & 0xFFFFFFFF).view(np.int64)
        return (
            self.ids[ranges(starts, lengths)],
            lengths_to_offsets(lengths)[np.searchsorted(word_offsets, text_offsets)],
        )

    def _learn(self, words: pa.Array) -> np.ndarray:
        ids, offsets = self.encode(words)
        start, self.used = self.used, self.used + len(ids)
        if self.used > len(self.ids):
            self.ids = np.concatenate([self.ids[:start], ids])
        self.ids[start : self.used] = ids
        return start + offsets[:-1] << 32 | np.diff(offsets)


def _build_word_keys(data: np.ndarray, word_offsets: np.ndarray) -> np.ndarray:
    """Build cache keys for the words delimited by ``word_offsets``, one column per word."""
    chunks = sliding_uint64(data)
    lengths = np.diff(word_offsets)
    keys = np.zeros((INTS_PER_KEY, len(lengths)), np.uint64)
    active_words = np.arange(len(lengths))
    for byte_offset, key in zip(itertools.count(0, 8), keys):
        remaining = lengths[active_words] - byte_offset
        key[active_words] = (
            chunks[word_offsets[active_words] + byte_offset]
            & LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        active_words = active_words[remaining > 8]
    keys[-1] |= lengths.view(np.uint64) << 56
    return keys

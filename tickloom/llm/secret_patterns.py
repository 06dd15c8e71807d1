"""Regex patterns for candidate secrets, and heuristics to distinguish real credentials from placeholders."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

# One pattern per candidate kind; group 1 captures the credential. Patterns must be valid in both Python and RE2.
PATTERNS = {
    "assign": r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"(AKIA[A-Z0-9]{16,})",
    "hex": r"([0-9a-f]{24,})",
    "url": r"://[^\s:/@]+:([^\s:/@]+)@",
    "bearer": r"[Bb]earer +([A-Za-z0-9+/_.~=-]{16,})",
    "prefixed": r"\b((?:gh[oprsu]_|glpat-|xox[abprs]-|[rs]k_live_|AIza)[A-Za-z0-9_-]{16,})",
    "random": r"([A-Za-z0-9+/_-]{20,}={0,2})",
}
KINDS = tuple(PATTERNS)
# These kinds are always reported. The others produce too many false positives without corpus-wide statistics.
BASE_KINDS = KINDS[:3]
MIN_VALUE_LENGTH = 6
# Substrings that mark placeholder credentials in documentation and templates.
PLACEHOLDER_WORDS = (
    "changeme",
    "dummy",
    "example",
    "password",
    "placeholder",
    "redacted",
    "sample",
    "xxxx",
    "your",
)
# Minimum Shannon entropy of a live credential, in bits per character.
MIN_ENTROPY = 2.5
# Minimum rate of character class transitions (digit, lowercase, uppercase) for a value to count as random.
MIN_CLASS_CHANGES = 0.35


class Candidate(NamedTuple):
    """A regex match spanning code points ``[start, end)``, with the captured credential as ``value``."""

    kind: str
    start: int
    end: int
    value: str


def looks_live(value: str) -> bool:
    """Return whether a value meets the entropy threshold and is neither a placeholder nor a variable reference."""
    entropy = -sum(
        count * math.log2(count / len(value)) for count in Counter(value).values()
    ) / len(value)
    is_placeholder = value[0] in "$<{%" or any(
        word in value.lower() for word in PLACEHOLDER_WORDS
    )
    return entropy >= MIN_ENTROPY and not is_placeholder


def looks_random(value: str) -> bool:
    """Return whether digits and letters alternate more often than in typical words, names, paths and numbers."""
    char_classes = [
        (char.isdigit(), char.isupper()) for char in value if char.isalnum()
    ]
    changes = sum(prev != curr for prev, curr in pairwise(char_classes))
    has_digits = any(is_digit for is_digit, _ in char_classes)
    # Exclude dash-separated hexadecimal groups, which are identifiers such as UUIDs.
    return (
        has_digits
        and changes >= MIN_CLASS_CHANGES * len(value)
        and bool(value.strip("0123456789abcdefABCDEF-"))
    )


def candidates(text: str, kinds: Iterable[str] = KINDS) -> Iterator[Candidate]:
    """Yield the leftmost non-overlapping matches of each kind, skipping those that fail validation.

    Base kinds may overlap each other. A match of any other kind is skipped if it overlaps one already yielded.
    """
    covered = bytearray(len(text))
    for kind in kinds:
        for match in re.finditer(PATTERNS[kind], text, re.ASCII):
            (start, end), value = match.span(), match[1]
            is_eligible = kind in BASE_KINDS or covered.find(1, start, end) < 0
            if (
                is_eligible
                and len(value) >= MIN_VALUE_LENGTH
                and (kind != "random" or looks_random(value))
            ):
                covered[start:end] = b"\1" * (end - start)
                yield Candidate(kind, start, end, value)

"""Synthetic training examples for the PII tagger, built from templates. All values are randomly generated.

In a template, ``#`` is a digit, ``{field}`` is a key of ``FIELD_GENERATORS`` or ``CUES``, and ``<...>`` marks the entity.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from random import Random

from tickloom.llm.pii_features import CUES, luhn_sum

# A text and its entities as (kind, start, end), with offsets in code points.
Example = tuple[str, list[tuple[str, int, int]]]

TEMPLATES = {
    "email": [
        "<{local}@{host}.{word}>",
        "<{local} [at] {word} [dot] {word}>",
        "<{local}[at]{host}.{word}>",
        "<{local}(at){host}.{word}>",
        "<{local} (at) {word} (dot) {word}>",
        "<{local} at {word} dot {word}>",
    ],
    "ip": [
        "<{octet}.{octet}.{octet}.{octet}>",
        "<{hex}:{hex}:{hex}:{hex}:{hex}:{hex}:{hex}:{hex}>",
    ],
    "card": [
        "<{card}>",
        "<{card}> ##/##",
        "{number} <{card}> ###",
        "<#### #### #### ####>",
        "<####-####-####-####>",
        "<#### ###### #####>",
    ],
    "phone": [
        "<+# (###) ###-####>",
        "<+## ## #### ####>",
        "<+#-###-###-####>",
        "<+###########>",
        "<(###) ###-####>",
        "<###-###-####>",
        "<###.###.####>",
        "<0## #### ####>",
        "<0###/#######>",
    ],
    "national_id": ["<###-##-####>"],
    "iban": [
        "<{Letter}{Letter}## #### #### #### #### ##>",
        "<{Letter}{Letter}####################>",
    ],
    "name": [
        "{Title}. <{Word}>",
        "{Title}. <{Word} {Word}>",
        "{Title} <{Word} {Word}>",
        "{Title} <{Word} {Letter}. {Word}>",
        "name is <{Word} {Word}>",
        "Name: <{Word} {Word}>",
        "Dear <{Word} {Word}>,",
        "signed by <{Word} {Word}>",
    ],
    "address": ["<{number} {Word} {Street}>", "<{number} {Word} {Word} {Street}>"],
    "birth_date": [
        "born <{date}>",
        "born on <{date}>",
        "DOB: <{date}>",
        "date of birth: <{date}>",
    ],
}
# Hard negatives: strings that resemble PII but are not.
NEGATIVE_TEMPLATES = [
    "{number}",
    "{number} {number} {number} {number}",
    "{number}-{number}",
    "{number}.{number}",
    "{number},###,###",
    "({number})",
    "+{number}",
    "${number}.##",
    "{number}%",
    "##:##:##",
    "{date}",
    "Version #.#",
    "#.{octet}.#",
    "{octet}.3##.{octet}.9##",
    "978-#-###-#####-#",
    "{serial}",
    "{word}{number}",
    "{word}.{word}",
    "@{word}",
    '{word} = "{digest}"',
    "{Title} {word}",
    "{Word} {Street}",
    "{Word} {Word}",
    "name {word}",
    "dear {word}",
    "born {word}",
    "at {word}",
    "dot",
]
DATE_TEMPLATES = [
    "####-##-##",
    "##/##/####",
    "##.##.####",
    "## {Month} ####",
    "{Month} #, ####",
    "{Month} ##, ####",
]
LOCAL_PART_TEMPLATES = [
    "{word}",
    "{word}.{word}",
    "{word}.##",
    "{word}_{word}",
    "{word}##",
]
# Cue words that are also common in ordinary prose.
AMBIGUOUS_CUES = [
    "at",
    "at",
    "at",
    "At",
    "may",
    "name",
    "dear",
    "born",
    "road",
    "drive",
]
PROSE_SHARE = 0.15
HOST_TEMPLATES = ["{word}", "{word}.{word}", "{word}#.{word}"]


def _random_digits(rng: Random, count: int) -> str:
    return "".join(rng.choices(string.digits, k=count))


def _random_luhn_number(rng: Random, length: int, valid: bool) -> str:
    payload = _random_digits(rng, length - 1)
    return payload + str(
        (-luhn_sum(payload + "0") + (0 if valid else rng.randint(1, 9))) % 10
    )


FIELD_GENERATORS = {
    "word": lambda rng: "".join(
        rng.choices(string.ascii_lowercase, k=rng.randint(4, 9))
    ),
    "letter": lambda rng: rng.choice(string.ascii_lowercase),
    "number": lambda rng: _random_digits(rng, rng.randint(1, 4)),
    "octet": lambda rng: str(rng.randrange(rng.choice([10, 100, 256, 256]))),
    "hex": lambda rng: f"{rng.getrandbits(16):04x}",
    "digest": lambda rng: f"{rng.getrandbits(160):040x}",
    "card": lambda rng: _random_luhn_number(
        rng, rng.choice([14, 15, 16, 16, 19]), True
    ),
    "serial": lambda rng: _random_luhn_number(
        rng, rng.choice([*range(5, 21), 14, 15, 16, 16, 16, 19]), False
    ),
    "date": lambda rng: _fill_template(rng, rng.choice(DATE_TEMPLATES)),
    "local": lambda rng: _fill_template(rng, rng.choice(LOCAL_PART_TEMPLATES)),
    "host": lambda rng: _fill_template(rng, rng.choice(HOST_TEMPLATES)),
}


def _fill_template(rng: Random, template: str) -> str:
    def replace_placeholder(match: re.Match) -> str:
        if not match[1]:
            return rng.choice(string.digits)
        name = match[1].lower()
        value = (
            FIELD_GENERATORS[name](rng)
            if name in FIELD_GENERATORS
            else rng.choice(CUES[name].split())
        )
        return value.capitalize() if match[1].istitle() else value

    return re.sub(r"#|\{(\w+)\}", replace_placeholder, template)


def _random_filler(rng: Random) -> str:
    words = [FIELD_GENERATORS["word"](rng) for _ in range(rng.choice([0, 1, 2, 2, 3]))]
    return "".join(
        rng.choice([word, word, word, word.title()]) + _random_separator(rng)
        for word in words
    )


def _random_separator(rng: Random) -> str:
    punctuation = rng.choice(string.punctuation) * rng.randint(1, 3)
    return rng.choices(
        [" ", ", ", ". ", ".\n", "\n", f"{punctuation} ", f" {punctuation} "],
        [20, 3, 3, 1, 1, 3, 1],
    )[0]


def _random_prose(rng: Random) -> str:
    """Generate prose that contains no entities."""
    words = [
        (
            rng.choice(AMBIGUOUS_CUES)
            if rng.random() < 0.12
            else FIELD_GENERATORS["word"](rng)
        )
        for _ in range(24)
    ]
    text = "".join(
        word + rng.choices([" ", ", ", ". ", ".\n", " | "], [30, 3, 3, 1, 1])[0]
        for word in words
    )
    return re.sub(r"(?<=\.\s)[a-z]", lambda match: match[0].upper(), text)


def synthetic_examples(count: int, seed: int = 0) -> Iterator[Example]:
    """Yield short labelled texts: filler words around two entities or hard negatives, or occasionally plain prose."""
    rng = Random(seed)
    templates = [
        (kind, template)
        for kind, kind_templates in TEMPLATES.items()
        for template in kind_templates
    ]
    for _ in range(count):
        if rng.random() < PROSE_SHARE:
            yield _random_prose(rng), []
            continue
        text, entities = _random_filler(rng), []
        for _ in range(2):
            if rng.random() < 0.5:
                kind, template = rng.choice(templates)
                prefix, entity, suffix = re.split("[<>]", _fill_template(rng, template))
                entities.append((kind, len(text + prefix), len(text + prefix + entity)))
                text += prefix + entity + suffix
            else:
                text += _fill_template(rng, rng.choice(NEGATIVE_TEMPLATES))
            text += _random_separator(rng) + _random_filler(rng)
        yield text, entities

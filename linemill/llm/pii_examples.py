"""Synthetic training examples for a corpus without PII annotations.

Random fake PII values and similar-looking non-PII values (hard negatives) are inserted into
corpus passages, with and without their typical context words.
"""

import string
from collections.abc import Iterator, Sequence
from random import Random

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, length, lit, pmod, substring, xxhash64

from linemill.llm.corpus import hash_sample, row_key, text_or_empty
from linemill.llm.pii_candidates import (
    NON_PII_CONTEXT_WORDS,
    PII_KINDS,
    PII_CONTEXT_WORDS,
    extract_digits,
    iban_remainder,
    luhn_remainder,
)

# A text and the ``(kind, start, end)`` of every PII span in it.
Example = tuple[str, Sequence[tuple[str, int, int]]]

# Placeholders: # is a digit, N a digit from 2 to 8, % an octet, H a hex group, and ~ a name.
# These formats are recognizable as PII without context.
_DISTINCTIVE_TEMPLATES = {
    "email": (
        "~@~.com",
        "~.##@~.~.org",
        "~ [at] ~ [dot] com",
        "~(at)~.de",
        "~ at ~ dot net",
    ),
    "ip": ("%.%.%.%", "%[.]%[.]%[.]%", "H:H:H:H:H:H:H:H", "H:H::H:H"),
    "card": (
        "N### #### #### ####",
        "N###-####-####-####",
        "N###.####.####.####",
        "N" + 15 * "#",
    ),
    "phone": (
        "+# (N##) N##-####",
        "+## N# #### ####",
        "(N##) N##-####",
        "N##-N##-####",
    ),
    "ssn": ("N#N-#N-###N",),
    "iban": (
        "DE00 #### #### #### #### ##",
        "GB00ABCD##############",
        "BE00 #### #### ####",
    ),
}
# These formats are PII only when preceded by a matching context word.
_AMBIGUOUS_TEMPLATES = {
    "email": ("~ at ~.com",),
    "phone": ("N##N######", "0N## ### ####"),
    "ssn": ("N#N#N###N", "N#N #N ###N"),
    "birth_date": ("19##-0N-1#", "20##-0N-2N", "N/1#/19##", "1#.0N.20##"),
}
# These formats are never PII.
_NON_PII_TEMPLATES = (
    "#.##.N###.###",
    "1#:N#:N#",
    "#### #### #### #### ####",
    "978-#-###-#####-#",
    "20## 20## 20## 20##",
    "1###########",
    "XK## #### #### ####",
)
_PASSAGE_CHARACTERS = 160


def generate_synthetic_examples(
    docs: DataFrame, count: int = 6000, seed: int = 0
) -> list[Example]:
    """Generate ``count`` examples from passages of up to ``count`` hash-sampled documents."""
    hashed_docs = docs.select(
        text_or_empty().alias("text"), xxhash64(lit(seed), row_key()).alias("lot")
    )
    start = pmod("lot", greatest(length("text") - _PASSAGE_CHARACTERS, lit(1))) + 1
    passages_df = hashed_docs.withColumn(
        "text", substring("text", start.cast("int"), _PASSAGE_CHARACTERS)
    )
    passages = [
        row.text for row in hash_sample(passages_df, col("lot"), count).collect()
    ] or [""]
    rng = Random(seed)
    return [_generate_example(rng, passages[i % len(passages)]) for i in range(count)]


def _generate_example(rng: Random, passage: str) -> Example:
    # Drop words that may be real PII, which would otherwise be mislabelled as negatives.
    words = [
        word
        for word in passage.split(" ")
        if not extract_digits(word) and "@" not in word
    ]
    insert_at = rng.randint(0, len(words))
    text, spans = " ".join(words[:insert_at]), []
    for keyword, value, kind in _generate_insertions(rng):
        text += f" {keyword}{rng.choice(['', ':', ' no.', ' is'])} " if keyword else " "
        if kind:
            spans.append((kind, len(text), len(text) + len(value)))
        text += value
    return " ".join([text, *words[insert_at:]]), spans


def _generate_insertions(rng: Random) -> Iterator[tuple[str, str, str | None]]:
    """Yield one or two ``(keyword, value, kind)`` tuples. ``kind`` is None for non-PII values."""
    for _ in range(rng.choice([1, 1, 2])):
        kind, draw = rng.choice(PII_KINDS), rng.random()
        keyword = rng.choice(PII_CONTEXT_WORDS[kind])
        if kind in _DISTINCTIVE_TEMPLATES and draw < 0.45:
            value = _with_check_digits(
                kind, _fill_template(rng, _DISTINCTIVE_TEMPLATES[kind])
            )
            yield rng.choice(["", keyword]), value, kind
        elif kind in _AMBIGUOUS_TEMPLATES and draw < 0.6:
            yield keyword, _fill_template(rng, _AMBIGUOUS_TEMPLATES[kind]), kind
        elif kind in ("phone", "ssn") and draw < 0.7:
            yield rng.choice(NON_PII_CONTEXT_WORDS), _fill_template(
                rng, _DISTINCTIVE_TEMPLATES[kind][-1:]
            ), None
        else:
            value = _fill_template(
                rng, _AMBIGUOUS_TEMPLATES.get(kind, _NON_PII_TEMPLATES)
            )
            yield rng.choice(["", rng.choice(NON_PII_CONTEXT_WORDS)]), value, None


def _fill_template(rng: Random, templates: Sequence[str]) -> str:
    generators = {
        "#": lambda: str(rng.randint(0, 9)),
        "N": lambda: str(rng.randint(2, 8)),
        "%": lambda: str(rng.randint(1, 254)),
        "H": lambda: f"{rng.getrandbits(16):x}",
        "~": lambda: "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 10))),
    }
    return "".join(
        generators[char]() if char in generators else char
        for char in rng.choice(templates)
    )


def _with_check_digits(kind: str, value: str) -> str:
    if kind == "card":
        return value[:-1] + str(-luhn_remainder(extract_digits(value[:-1] + "0")) % 10)
    if kind == "iban":
        return f"{value[:2]}{98 - iban_remainder(value):02d}{value[4:]}"
    return value

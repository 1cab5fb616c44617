"""Generate candidate PII spans and extract their format and context features."""

from __future__ import annotations

import ipaddress
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import pyarrow as pa
import pyarrow.compute as pc
import regex

PII_KINDS = ("email", "ip", "card", "phone", "ssn", "iban", "birth_date")

# Context words that often appear shortly before each kind of PII.
PII_CONTEXT_WORDS = {
    "email": ("email", "mail", "contact", "write", "reach"),
    "ip": ("ip", "address", "client", "login", "host"),
    "card": ("card", "visa", "mastercard", "credit", "debit"),
    "phone": ("phone", "tel", "call", "mobile", "fax"),
    "ssn": ("ssn", "security", "taxpayer"),
    "iban": ("iban", "account", "bank", "transfer"),
    "birth_date": ("born", "birth", "birthday", "dob"),
}
# Context words indicating that the following number or name is not PII.
NON_PII_CONTEXT_WORDS = (
    "order",
    "invoice",
    "isbn",
    "serial",
    "version",
    "build",
    "released",
    "visit",
)

_CONTEXT_CHARACTERS = 48
_NO_CONTEXT_DISTANCE = 9
_EMAIL_LOCAL_CHARS = "A-Za-z0-9._%+-"
_OBFUSCATED_AT = r"(?: ?[\[({](?:at|AT|@)[\])}] ?| at | AT | @ |@)"
_OBFUSCATED_DOT = r"(?: ?[\[({](?:dot|DOT|\.)[\])}] ?| dot | DOT |\.)"
_WORDS = regex.compile(r"\p{L}+")
_NUMBER_BEFORE = regex.compile(r"[0-9][ ./:-]?\Z")
_NUMBER_AFTER = regex.compile(r"[ ./:-]?[0-9]")


def extract_digits(value: str) -> list[int]:
    """Return the ASCII digits in ``value`` as integers."""
    return [int(character) for character in value if "0" <= character <= "9"]


def luhn_remainder(digits: Sequence[int]) -> int:
    """Return the Luhn checksum modulo 10, which is 0 if the final check digit is valid."""
    return (
        sum(digits[::-2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    ) % 10


def iban_remainder(value: str) -> int:
    """Return the IBAN checksum modulo 97, which is 1 if the check digits are valid."""
    rotated = (value[4:] + value[:4]).replace(" ", "")
    return int("".join(str(int(character, 36)) for character in rotated)) % 97


def _is_card(value: str) -> bool:
    digits = extract_digits(value)
    return 13 <= len(digits) <= 19 and not luhn_remainder(digits)


def _is_phone(value: str) -> bool:
    return 9 <= len(extract_digits(value)) <= 15


def _is_ipv4(value: str) -> bool:
    octets = (octet.lstrip("0") for octet in value.replace("[.]", ".").split("."))
    return all((len(octet), octet) <= (3, "255") for octet in octets)


def _is_ipv6(value: str) -> bool:
    try:
        return bool(ipaddress.IPv6Address(value))
    except ValueError:
        return False


def _is_ssn(value: str) -> bool:
    return value[:3] not in ("000", "666") and value[0] != "9" and value[-4:] != "0000"


@dataclass(frozen=True)
class PatternRecognizer:
    """A regex recognizer for one kind of PII, with a checksum or range validator.

    A ``strict`` recognizer yields the leftmost, non-overlapping matches that pass validation.
    Others yield all matches, including overlapping ones, and pass validity to the model as a
    feature. Matches cannot start inside a run of ``lead`` characters, keeping the search linear.
    """

    kind: str
    pattern: str
    is_valid: Callable[[str], bool] = bool
    lead: str = "0-9A-Za-z"
    strict: bool = False

    def spans(self, texts: pa.Array) -> Iterator[tuple[int, int, int, bool]]:
        """Yield ``(row, start, end, valid)`` per match, prefiltering the texts with Arrow."""
        lookbehind = rf"(?<![{self.lead}])" if self.lead else ""
        loose_pattern = f"{lookbehind}(?:{self.pattern})(?![0-9A-Za-z])"
        compiled = regex.compile(
            rf"(?:\G|{lookbehind}){self.pattern}" if self.strict else loose_pattern
        )
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, self.pattern)
        ).to_pylist():
            for match in compiled.finditer(
                texts[row].as_py(), overlapped=not self.strict
            ):
                valid = self.is_valid(match[0])
                if valid or not self.strict:
                    yield row, *match.span(), valid


RECOGNIZERS = (
    PatternRecognizer(
        "email",
        rf"[{_EMAIL_LOCAL_CHARS}]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
        bool,
        _EMAIL_LOCAL_CHARS,
        True,
    ),
    PatternRecognizer("ip", r"[0-9]+(?:\.[0-9]+){3}", _is_ipv4, "0-9", True),
    PatternRecognizer("card", r"[0-9](?:[ -]?[0-9])+", _is_card, "", True),
    PatternRecognizer("phone", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone, "", True),
    PatternRecognizer(
        "email",
        rf"[{_EMAIL_LOCAL_CHARS}]+{_OBFUSCATED_AT}[A-Za-z0-9-]+(?:{_OBFUSCATED_DOT}[A-Za-z][A-Za-z0-9-]+)+",
        lead=_EMAIL_LOCAL_CHARS,
    ),
    PatternRecognizer("ip", r"[0-9]{1,3}(?:(?:\.|\[\.\])[0-9]{1,3}){3}", _is_ipv4),
    PatternRecognizer(
        "ip", r"[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7}", _is_ipv6, "0-9A-Za-z:"
    ),
    PatternRecognizer("card", r"[0-9]{4}(?:[ ./-]?[0-9]{4}){3}", _is_card),
    PatternRecognizer(
        "phone", r"\+[0-9]{1,3}[ .-]?\(?[0-9]{2,4}\)?[ .-]?[0-9]{3,4}[ .-]?[0-9]{4}"
    ),
    PatternRecognizer(
        "phone", r"(?:\([0-9]{3,4}\)|[0-9]{3,4})[ ./-]?[0-9]{3,4}[ .-]?[0-9]{4}"
    ),
    PatternRecognizer("ssn", r"[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}", _is_ssn),
    PatternRecognizer(
        "iban",
        r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?",
        lambda value: iban_remainder(value) == 1,
    ),
    PatternRecognizer(
        "birth_date", r"[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4}"
    ),
)


@dataclass(frozen=True)
class Candidate:
    """A possible PII span in the text at ``row``. Offsets are in code points, end exclusive."""

    row: int
    kind: str
    start: int
    end: int
    strict: bool


def generate_candidates(texts: pa.Array) -> Iterator[tuple[Candidate, list[float]]]:
    """Yield each candidate in ``texts`` with its feature vector. Candidates may overlap."""
    get_text = cache(lambda row: texts[row].as_py())
    for recognizer in RECOGNIZERS:
        recognizer_one_hot = [recognizer is other for other in RECOGNIZERS]
        for row, start, end, valid in recognizer.spans(texts):
            candidate = Candidate(row, recognizer.kind, start, end, recognizer.strict)
            yield candidate, [
                *recognizer_one_hot,
                valid,
                *_extract_features(get_text(row), candidate),
            ]


def _extract_features(text: str, span: Candidate) -> list[float]:
    value = text[span.start : span.end]
    left_context = text[max(span.start - _CONTEXT_CHARACTERS, 0) : span.start]
    reversed_words = _WORDS.findall(left_context.lower())[::-1]
    separators = [character for character in value if not character.isalnum()]

    def keyword_distance(keywords: Sequence[str]) -> int:
        return next(
            (n for n, word in enumerate(reversed_words) if word in keywords),
            _NO_CONTEXT_DISTANCE,
        )

    return [
        len(value),
        len(extract_digits(value)),
        len(separators),
        len(set(separators)),
        separators.count(" "),
        any(bracket in separators for bracket in "([{"),
        bool(_NUMBER_BEFORE.search(left_context[-2:])),
        bool(_NUMBER_AFTER.match(text, span.end)),
        keyword_distance(PII_CONTEXT_WORDS[span.kind]),
        min(map(keyword_distance, PII_CONTEXT_WORDS.values())),
        keyword_distance(NON_PII_CONTEXT_WORDS),
    ]

"""Generate candidate PII spans and extract their format and context features."""

from __future__ import annotations

import ipaddress
from collections import defaultdict
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

KINDS = ("email", "ip", "card", "phone")
CONTEXT_CHARACTERS = 40


class CandidateGenerator(NamedTuple):
    """A regex that proposes spans, run only on texts that match the cheap ``trigger`` prefilter.

    Valid matches of a ``base`` pattern are marked ``certain`` and bypass the classifier.
    """

    kind: str
    trigger: str
    pattern: str
    base: bool = False


class Candidate(NamedTuple):
    """A candidate span, with offsets in code points and an exclusive end."""

    kind: str
    start: int
    end: int
    certain: bool


_DOMAIN_LABEL = "[A-Za-z0-9-]++"
_NORTH_AMERICAN_PHONE = r"(?:\+?1[ .-])?\(?[0-9]{3}\)?[ .-]?[0-9]{3}[ .-][0-9]{4}"
_AT = r"(?: ?[\[({]at[\])}] ?| at | ?@ ?)"
_DOT = r"(?: ?[\[({]dot[\])}] ?| dot |\.)"
_NUMBER = r"[0-9]([ ()./-]{0,2}[0-9]){6}"
_DIGIT_BOUNDARY_TEMPLATE = r"(?<![0-9])(?:%s)(?![0-9])"

# (*SKIP) skips an entire run when no later start within it could match. Without it, a long
# run of letters or digits would take quadratic time.
GENERATORS = (
    CandidateGenerator(
        "email",
        "@",
        rf"[A-Za-z0-9._%+-]++(*SKIP)@{_DOMAIN_LABEL}(?:\.{_DOMAIN_LABEL})++",
        True,
    ),
    CandidateGenerator(
        "ip", r"[0-9]\.[0-9]+\.[0-9]", r"[0-9]++(*SKIP)(?:\.[0-9]++){3}", True
    ),
    CandidateGenerator("card", _NUMBER, r"[0-9](?:[ -]?[0-9])++", True),
    CandidateGenerator("phone", r"\+[0-9]", r"\+[0-9][ ().0-9-]+[0-9]", True),
    CandidateGenerator(
        "email",
        # In a trigger, \w would match only ASCII.
        rf"(?i){_AT}[^ .]+{_DOT}[^\s.]",
        rf"(?i)[\w.%+-]++(*SKIP){_AT}[\w-]++(?:{_DOT}[\w-]++){{1,6}}",
    ),
    CandidateGenerator(
        "ip",
        r":[0-9A-Fa-f]{0,4}:[0-9A-Fa-f]",
        r"(?i)(?<![0-9a-f:])(?:[0-9a-f]{0,4}:){2,7}[0-9a-f]{1,4}",
    ),
    CandidateGenerator("card", _NUMBER, _DIGIT_BOUNDARY_TEMPLATE % r"[0-9]{13,19}"),
    CandidateGenerator(
        "card",
        _NUMBER,
        _DIGIT_BOUNDARY_TEMPLATE % r"[0-9]{4}([ .-])[0-9]{4}\1[0-9]{4}\1[0-9]{4}",
    ),
    CandidateGenerator(
        "card",
        _NUMBER,
        _DIGIT_BOUNDARY_TEMPLATE % r"[0-9]{4}([ .-])[0-9]{6}\1[0-9]{4,5}",
    ),
    CandidateGenerator(
        "phone", _NUMBER, _DIGIT_BOUNDARY_TEMPLATE % _NORTH_AMERICAN_PHONE
    ),
    CandidateGenerator(
        "phone",
        _NUMBER,
        _DIGIT_BOUNDARY_TEMPLATE % r"\(?0[0-9]{1,4}\)?(?:[ ./-][0-9]{2,8}){1,4}",
    ),
    CandidateGenerator(
        "phone",
        _NUMBER,
        _DIGIT_BOUNDARY_TEMPLATE % r"\+[0-9]{1,3}(?:[ .-][0-9]{2,8}){2,3}",
    ),
    CandidateGenerator(
        "phone", _NUMBER, _DIGIT_BOUNDARY_TEMPLATE % r"[0-9]{3}-[0-9]{4}|[0-9]{9,12}"
    ),
)

# Keywords that typically precede each kind of PII, and keywords that indicate a non-PII number.
CONTEXT_KEYWORDS = {
    "email": "email e-mail mail contact write reach kontakt courriel correo".split(),
    "ip": "ip ipv6 address host client login server".split(),
    "card": "card visa mastercard amex credit debit payment karte carte tarjeta".split(),
    "phone": "phone tel call mobile cell fax whatsapp telefon téléphone teléfono".split(),
}
NON_PII_KEYWORDS = """
    order invoice isbn ean tracking serial id ref sku version build timestamp total
""".split()
UNITS = "usd eur bytes km kg ms units people views".split()

_DIGIT_COUNT_RANGES = {"card": range(13, 20), "phone": range(7, 16)}
_MAX_ADDRESS_LENGTH = 254
_NOT_DIGITS = regex.compile("[^0-9]+")
_WORD = regex.compile(r"\pL[\w-]*")
_DATE = regex.compile(r"[0-3]?[0-9][./-][0-3]?[0-9][./-](19|20)[0-9]{2}(?![0-9])")
_COMMON_TLD = regex.compile(r"(?i)\W(com|org|net|edu|gov|info|[a-z]{2})$")


def find_candidates(texts: pa.Array) -> dict[int, list[Candidate]]:
    """Return possibly overlapping candidates by row index, omitting rows that have none."""
    spans_by_row: dict[int, dict[tuple, bool]] = defaultdict(dict)
    rows_by_trigger = {
        trigger: pc.indices_nonzero(
            pc.match_substring_regex(texts, trigger)
        ).to_pylist()
        for trigger in {generator.trigger for generator in GENERATORS}
    }
    for kind, trigger, pattern, is_base in GENERATORS:
        compiled = regex.compile(pattern)
        for row in rows_by_trigger[trigger]:
            for match in compiled.finditer(texts[row].as_py()):
                certain = is_base and is_valid(kind, match[0])
                if certain or _is_plausible(kind, match[0]):
                    spans_by_row[row].setdefault((kind, *match.span()), certain)
    return {
        row: [Candidate(*span, certain) for span, certain in spans.items()]
        for row, spans in spans_by_row.items()
    }


def is_valid(kind: str, value: str) -> bool:
    """Return whether ``value`` passes strict validation for ``kind``."""
    if kind == "card":
        return 16 <= len(_extract_digits(value)) <= 19 and passes_luhn(
            _extract_digits(value)
        )
    if kind == "phone":
        return 8 <= len(_extract_digits(value)) <= 15
    if kind == "ip" and ":" not in value:
        return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in value.split("."))
    if kind == "ip":
        try:
            ipaddress.IPv6Address(value)
        except ValueError:
            return False
    return True


def passes_luhn(digits: str) -> bool:
    """Return whether ``digits`` ends with a valid Luhn check digit."""
    values = [
        int(digit) * (1 + index % 2) for index, digit in enumerate(reversed(digits))
    ]
    return sum(value // 10 + value % 10 for value in values) % 10 == 0


def features(text: str, candidate: Candidate) -> np.ndarray:
    """Build a feature vector from the span's format, adjacent characters and nearby words."""
    kind, start, end, _ = candidate
    value = text[start:end]
    digits = _extract_digits(text[start:end])
    group_lengths = [len(group) for group in _NOT_DIGITS.split(value) if group] or [0]
    before = text[max(start - CONTEXT_CHARACTERS, 0) : start].rjust(2)
    after = text[end : end + CONTEXT_CHARACTERS].ljust(2)
    words_before = _WORD.findall(before.lower())[::-1]
    words_after = _WORD.findall(after.lower())
    format_features = [
        *(kind == known_kind for known_kind in KINDS),
        len(value),
        len(digits),
        len(group_lengths),
        min(group_lengths),
        max(group_lengths),
        group_lengths[-1],
        int(digits[:1] or -1),
        is_valid(kind, value),
        kind == "card" and passes_luhn(digits),
        *(value.count(char) for char in " .-/:+(["),
        _DATE.match(value) is not None,
        _COMMON_TLD.search(value) is not None,
    ]
    context_features = [
        before[-1].isalnum() or after[0].isalnum(),
        before[-1] in "./-_=#$" or (after[0] in ".,/-_" and after[1].isalnum()),
        _keyword_proximity(words_before, CONTEXT_KEYWORDS[kind]),
        _keyword_proximity(words_before, NON_PII_KEYWORDS),
        _keyword_proximity(words_after[:1], UNITS),
    ]
    return np.array(format_features + context_features, np.float32)


def _is_plausible(kind: str, value: str) -> bool:
    if kind in _DIGIT_COUNT_RANGES:
        return len(_extract_digits(value)) in _DIGIT_COUNT_RANGES[kind]
    return len(value) <= _MAX_ADDRESS_LENGTH


def _extract_digits(value: str) -> str:
    return _NOT_DIGITS.sub("", value)


def _keyword_proximity(words_by_distance: list[str], keywords: list[str]) -> float:
    return next(
        (
            1 / distance
            for distance, word in enumerate(words_by_distance, 1)
            if word in keywords
        ),
        0.0,
    )

"""Types of personally identifiable information (PII), with strict patterns and validators."""

import re
from collections.abc import Iterator
from typing import NamedTuple

PII_TYPES = ("email", "ip", "card", "phone")

_MAILBOX_CHARACTER = "[A-Za-z0-9._%+-]"
_EMAIL = re.compile(rf"{_MAILBOX_CHARACTER}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Matching only at the start of a run of mailbox characters keeps the search linear on long runs.
_EMAIL_AT_RUN_START = re.compile(f"(?<!{_MAILBOX_CHARACTER}){_EMAIL.pattern}")

# One loose pattern per PII type, which even an obfuscated or mistyped identifier must contain.
_REQUIRED_PATTERNS = tuple(
    re.compile(pattern, re.IGNORECASE)
    for pattern in (
        r"\w@|\Wat\W",
        r"[0-9a-f]\[?[.:]",
        r"(?:[0-9]\D*+){12}",
        r"(?:[0-9]\D*+){7}",
    )
)


class Span(NamedTuple):
    """An identifier of type ``PII_TYPES[kind]`` at code points ``start`` to ``end`` (exclusive)."""

    start: int
    kind: int
    end: int
    verified: bool


def passes_luhn(digits: str) -> bool:
    """Return whether a number has a valid Luhn check digit."""
    weighted = (
        int(digit) * (1 + index % 2) for index, digit in enumerate(reversed(digits))
    )
    return sum(sum(divmod(value, 10)) for value in weighted) % 10 == 0


def is_plausible(kind: int, text: str) -> bool:
    """Return whether ``text`` could be an identifier of type ``PII_TYPES[kind]`` in any format."""
    return bool(_REQUIRED_PATTERNS[kind].search(text))


def find_verified_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each PII type that pass validation, sorted.

    An IP address must have no octet above 255, a card number 14 to 19 digits that pass the Luhn
    check, and a phone number a plus sign and 10 to 15 digits. Substrings of a rejected match are
    not retried.
    """
    matches_by_kind = (
        _find_emails(text),
        (m for m in _IP.finditer(text) if all(map(_is_valid_octet, m[0].split(".")))),
        (
            m
            for m in _CARD.finditer(text)
            if 14 <= len(d := _extract_digits(m)) <= 19 and passes_luhn(d)
        ),
        (m for m in _PHONE.finditer(text) if 10 <= len(_extract_digits(m)) <= 15),
    )
    spans = (
        Span(m.start(), kind, m.end(), True)
        for kind, matches in enumerate(matches_by_kind)
        for m in matches
    )
    return sorted(spans)


def _find_emails(text: str) -> Iterator[re.Match]:
    match = _EMAIL_AT_RUN_START.search(text) if "@" in text else None
    while match:
        yield match
        match = _EMAIL.match(text, match.end()) or _EMAIL_AT_RUN_START.search(
            text, match.end()
        )


def _extract_digits(match: re.Match) -> str:
    return re.sub("[^0-9]", "", match[0])


def _is_valid_octet(part: str) -> bool:
    return int(part.lstrip("0")[:4] or 0) <= 255

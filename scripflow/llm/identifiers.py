"""Detect PII in text: email addresses, IP addresses, card numbers and phone numbers."""

from __future__ import annotations

import re
from typing import NamedTuple

IDENTIFIER_KINDS = ("email", "ip", "card", "phone")
# A text that does not match this pattern cannot contain an identifier.
PREFILTER_PATTERN = r"@|[0-9][\x20().-]*[0-9]"

# The email and IP patterns consume their leading run even if the rest fails to match, since no later
# start within that run could succeed. This keeps the search linear in the length of the text.
EMAIL_PATTERN = re.compile(
    r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?"
)
IP_PATTERN = re.compile(r"[0-9]++((?:\.[0-9]++){3})?")
CARD_PATTERN = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE_PATTERN = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


class Identifier(NamedTuple):
    """A match with code point offsets (`end` is exclusive) and a normalized `value`."""

    kind: str
    start: int
    end: int
    value: str


def find_identifiers(text: str) -> list[Identifier]:
    """Return the leftmost non-overlapping matches of each kind that pass its validation."""
    detectors = zip(
        IDENTIFIER_KINDS,
        (EMAIL_PATTERN, IP_PATTERN, CARD_PATTERN, PHONE_PATTERN),
        (_parse_email, _parse_ip, _parse_card, _parse_phone),
    )
    return [
        Identifier(kind, *match.span(), value)
        for kind, pattern, parse in detectors
        if kind != "email" or "@" in text
        for match in pattern.finditer(text)
        if (value := parse(match))
    ]


def _parse_email(match: re.Match) -> str | None:
    return match[0].lower() if match[1] else None


def _parse_ip(match: re.Match) -> str | None:
    octets = [octet.lstrip("0") or "0" for octet in match[0].split(".")]
    is_valid = match[1] and all(
        len(octet) <= 3 and int(octet) <= 255 for octet in octets
    )
    return ".".join(octets) if is_valid else None


def _parse_card(match: re.Match) -> str | None:
    digits = _extract_digits(match)
    if not 12 <= len(digits) <= 19:
        return None
    luhn_terms = (
        int(digit) * (1 + position % 2)
        for position, digit in enumerate(reversed(digits))
    )
    return (
        digits if sum(sum(divmod(term, 10)) for term in luhn_terms) % 10 == 0 else None
    )


def _parse_phone(match: re.Match) -> str | None:
    digits = _extract_digits(match)
    return digits if 9 <= len(digits) <= 15 else None


def _extract_digits(match: re.Match) -> str:
    return re.sub("[^0-9]", "", match[0])

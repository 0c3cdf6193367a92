"""Patterns for high-confidence and candidate PII spans. Every search runs in linear time."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

# The kinds with high-confidence patterns, followed by those that only the classifier adds.
HIGH_CONFIDENCE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*HIGH_CONFIDENCE_KINDS, "account", "iban", "ssn", "secret", "name")


class Span(NamedTuple):
    """A text span and its PII kind. Offsets are in code points, and ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def passes_luhn(value: str) -> bool:
    """Return whether ``value`` has 12 to 19 digits and a valid Luhn checksum."""
    digits = extract_digits(value)[::-1]
    if not 12 <= len(digits) <= 19:
        return False
    doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[1::2])
    return (sum(map(int, digits[::2])) + doubled_sum) % 10 == 0


def has_octets(value: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in value.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def has_phone_length(value: str) -> bool:
    return 9 <= len(extract_digits(value)) <= 15


def passes_mod_97(value: str) -> bool:
    iban = value.replace(" ", "")
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1


_EMAIL_LOCAL_PART_CHARS = (
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
)
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_VALIDATED_NUMBER_PATTERNS = (
    ("ip", re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"), has_octets),
    ("card", re.compile(r"[0-9](?:[ -]?[0-9])++"), passes_luhn),
    ("phone", re.compile(r"\+[0-9][ ().0-9-]+[0-9]"), has_phone_length),
)

# Honorifics that precede a name in English, German, French and Spanish.
TITLES = ("Mr", "Mrs", "Ms", "Dr", "Prof", "Herr", "Frau", "Mme", "Mlle", "Sr", "Sra")
_TITLE_PATTERN = rf"(?:{'|'.join(TITLES)})\.? "
_CAPITALISED_WORD_PATTERN = "[A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]{1,30}"
_OBFUSCATED_AT = r" ?[\[(]at[\])] ?"
_OBFUSCATED_DOT = r"(?: ?[\[(]dot[\])] ?| dot |\.)"

# High-recall patterns. A match, or its capture group if it has one, is only a candidate.
_CANDIDATE_PATTERNS = tuple(
    (kind, re.compile(pattern))
    for kind, pattern in (
        (
            "email",
            rf"(?<![\w.+-])[\w.+-]{{1,64}}+{_OBFUSCATED_AT}[\w-]+(?:{_OBFUSCATED_DOT}[\w-]+)+",
        ),
        ("ip", r"(?<![\w:])[0-9a-fA-F]{1,4}(?:::?[0-9a-fA-F]{1,4}){3,7}(?![\w:])"),
        (
            "phone",
            r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)",
        ),
        ("phone", r"(?<![\w.+-])0\d{1,4}(?:[ /.-]\d{2,8}){1,4}(?!\d)"),
        ("account", r"(?<!\w)(?:\d{4}(?:[ -]\d{4}){3}|\d{9,19})(?!\w)"),
        ("iban", r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"),
        ("ssn", r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])"),
        ("secret", r"(?a)(?<![\w-])(?=[A-Za-z_-]*+\d)(?=[\d_-]*+[A-Za-z])[\w-]{20,}+"),
        (
            "secret",
            r"""(?i)(?:password|passwd|secret|token|key)["']? ?[:=] ?["']?([^\s"']{6,})""",
        ),
        (
            "name",
            rf"\b{_TITLE_PATTERN}({_CAPITALISED_WORD_PATTERN}(?:[ -]{_CAPITALISED_WORD_PATTERN}){{0,2}})\b",
        ),
        ("name", rf"\b(?=({_CAPITALISED_WORD_PATTERN} {_CAPITALISED_WORD_PATTERN})\b)"),
    )
)

# A text that does not match has no high-confidence or candidate spans. Uses RE2 syntax.
PREFILTER_PATTERN = rf"[0-9@:=]|{_OBFUSCATED_AT}|(?:\b{_TITLE_PATTERN}|{_CAPITALISED_WORD_PATTERN} )[A-ZÀ-ÖØ-Þ]"


def in_reading_order(span: Span) -> tuple[int, int, int]:
    return span.start, KINDS.index(span.kind), span.end


def certain_spans(text: str) -> list[Span]:
    """Find high-confidence emails, IPv4 addresses, card numbers and international phone numbers.

    Matches are leftmost and do not overlap within a kind. A match that fails validation is dropped
    without searching for a shorter one inside it.
    """
    spans = list(_find_email_spans(text))
    for kind, pattern, is_valid in _VALIDATED_NUMBER_PATTERNS:
        spans += [
            Span(kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ]
    return sorted(spans, key=in_reading_order)


def _find_email_spans(text: str) -> Iterator[Span]:
    """Find emails by scanning left from each ``@domain``, to avoid rescanning long letter runs."""
    search_start = 0
    for domain in _EMAIL_DOMAIN_PATTERN.finditer(text):
        start = search_start + len(
            text[search_start : domain.start()].rstrip(_EMAIL_LOCAL_PART_CHARS)
        )
        search_start = domain.start()
        if start < domain.start():
            search_start = domain.end()
            yield Span("email", start, domain.end())


def find_candidate_spans(text: str) -> list[Span]:
    """Return the distinct spans matched by the high-recall patterns, ordered by position."""
    spans = {
        Span(kind, *match.span(pattern.groups))
        for kind, pattern in _CANDIDATE_PATTERNS
        for match in pattern.finditer(text)
    }
    return sorted(spans, key=in_reading_order)

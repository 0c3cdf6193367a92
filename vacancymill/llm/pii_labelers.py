"""Labeling functions that vote on whether a span is PII, and span feature extraction."""

from __future__ import annotations

import re
from typing import NamedTuple
from zlib import crc32

from vacancymill.llm.label_model import ABSTAIN, NO, YES
from vacancymill.llm.pii_patterns import (
    TITLES,
    Span,
    has_phone_length,
    passes_luhn,
    passes_mod_97,
)

FEATURE_COUNT = 2**14
_CONTEXT_CHARACTERS = 40
_CONTEXT_WORDS = 3

# Common given names in English, German, French and Spanish.
GIVEN_NAMES = frozenset(
    "alice amy andrew anna anne barbara bob brian carlos carmen charles claire daniel david diego "
    "elena elizabeth emily emma eric george hans helen isabel jacques james jane javier jean "
    "jennifer jessica john jorge josé joseph juan julia jürgen karen karl kevin klaus laura linda "
    "lisa lucía luis manuel margaret maria maría marie mary matthew michael michel miguel monika "
    "nancy nathalie nicolas olivia pablo patricia paul pedro peter petra philippe pierre richard "
    "robert sabine sarah sophie stefan steven susan thomas ursula william wolfgang".split()
)

# Words that mark capitalised phrases as places, organisations or documents.
NON_PERSON_WORDS = frozenset(
    "airport avenue bank city college commons company foundation general group hospital inc "
    "institute lake license ltd museum national new north park public river road saint school "
    "south states street united university version".split()
)

# Known prefixes and suffixes of real values: top-level domains, calling codes, card issuer
# numbers, country codes and the prefixes of well-known access keys.
_CARD_ISSUER_PATTERN = r"^(?:4|5[1-5]|2[2-7]|3[47]|6011|65)[0-9 -]{12}"
_GAZETTEER_PATTERNS = {
    "email": r"(?i)\b(?:com|org|net|edu|gov|io|de|fr|es|uk|ca)$",
    "phone": r"^\+(?:1|33|34|41|43|44|49|52|61|81|86|91)",
    "card": _CARD_ISSUER_PATTERN,
    "account": _CARD_ISSUER_PATTERN,
    "iban": r"^(?:AT|BE|CH|DE|ES|FR|GB|IT|NL)",
    "secret": r"^(?:AKIA|AIza|ghp_|sk-|sk_|xox[bp]-)",
}
_PLACEHOLDER_PATTERN = re.compile(
    r"(?i)^(.)(?:\1|[ .-])*+$|^(?:changeme|example|your|null|none)|^[<${\[]"
)

# High-precision formats for each kind of PII.
_PII_FORMAT_PATTERNS = {
    "email": r".+",
    "ip": r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}|(?:\w+:){7}\w+|\w{4}:.*::.*",
    "card": r"[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4,6}){2,3}",
    "account": r"[0-9]{15,16}|[0-9]{4}(?:[ -][0-9]{4}){3}",
    "phone": r"\+.+|\([0-9]{3}\).+|[0-9]{3}-[0-9]{3}-[0-9]{4}",
    "ssn": r".+",
}
# Dates, times, lists of years and ISBNs.
_NON_PII_FORMAT_PATTERN = re.compile(
    r"\d\d?[./-]\d\d?[./-]\d{2,4}|\d\d?(?::\d\d){2,3}|(?:(?:19|20)\d\d[ -]){3}\d{4}|97[89]\d{10}"
)

# Context keywords that indicate whether the following value is a given kind of PII or not PII.
_PAYMENT_KEYWORDS = (
    "card visa mastercard amex account iban karte konto carte compte tarjeta cuenta"
)
_PII_KEYWORDS = {
    kind: frozenset(words.split())
    for kind, words in {
        "email": "email mail contact write courriel correo kontakt",
        "ip": "ip address host client login",
        "card": _PAYMENT_KEYWORDS,
        "account": f"{_PAYMENT_KEYWORDS} passport phone tel mobile ssn",
        "iban": f"{_PAYMENT_KEYWORDS} transfer",
        "phone": "phone tel call mobile cell fax telefon téléphone teléfono",
        "ssn": "ssn social security",
        "secret": "password passwd secret token key apikey bearer",
        "name": f"{' '.join(TITLES).lower()} name dear signed patient regards sincerely",
    }.items()
}
_NON_PII_KEYWORDS = frozenset(
    "barcode build checksum commit digest doi ean hash invoice isbn md order part release serial "
    "sha sku ticket timestamp tracking version".split()
)
_WORD_PATTERN = re.compile(r"[^\W\d_]+")
_UNIT_PATTERN = re.compile(
    r" ?(?:bytes|km|kg|ms|ns|usd|eur|dollars|euros)\b|[.,][0-9]", re.IGNORECASE
)


class Mention(NamedTuple):
    """A span's text and its surrounding context."""

    kind: str
    value: str
    before: str
    after: str

    @classmethod
    def of(cls, text: str, span: Span) -> Mention:
        before = text[max(0, span.start - _CONTEXT_CHARACTERS) : span.start]
        after = text[span.end : span.end + _CONTEXT_CHARACTERS]
        return cls(span.kind, text[span.start : span.end], before, after)

    def words_before(self) -> list[str]:
        """Return up to ``_CONTEXT_WORDS`` lowercased words preceding the span, nearest first."""
        return _WORD_PATTERN.findall(self.before.lower())[: -_CONTEXT_WORDS - 1 : -1]


def by_layout(mention: Mention) -> int:
    if _NON_PII_FORMAT_PATTERN.fullmatch(mention.value):
        return NO
    pattern = _PII_FORMAT_PATTERNS.get(mention.kind)
    return YES if pattern and re.fullmatch(pattern, mention.value) else ABSTAIN


def by_check_digits(mention: Mention) -> int:
    """Vote by checksum or length. Abstain if Luhn fails: it may be a typo or a non-card account."""
    if mention.kind in ("card", "account"):
        return YES if passes_luhn(mention.value) else ABSTAIN
    if mention.kind == "iban":
        return YES if passes_mod_97(mention.value) else NO
    if mention.kind == "phone" and not has_phone_length(mention.value):
        return NO
    return ABSTAIN


def by_gazetteer(mention: Mention) -> int:
    if mention.kind == "name":
        words = _WORD_PATTERN.findall(mention.value.lower())
        if not NON_PERSON_WORDS.isdisjoint(words):
            return NO
        return YES if words[0] in GIVEN_NAMES else ABSTAIN
    if _PLACEHOLDER_PATTERN.match(mention.value):
        return NO
    pattern = _GAZETTEER_PATTERNS.get(mention.kind)
    return YES if pattern and re.search(pattern, mention.value) else ABSTAIN


def by_cue_word(mention: Mention) -> int:
    for word in mention.words_before():
        if word in _PII_KEYWORDS[mention.kind]:
            return YES
        if word in _NON_PII_KEYWORDS and mention.kind not in ("email", "name"):
            return NO
    return ABSTAIN


def by_surroundings(mention: Mention) -> int:
    """Vote ``NO`` if the context indicates an amount, a measurement or a path component."""
    is_amount = mention.value[-1].isdigit() and _UNIT_PATTERN.match(mention.after)
    return (
        NO
        if is_amount or re.search(r"(?:[/€£]|[0-9][.,])\Z", mention.before)
        else ABSTAIN
    )


LABELERS = {
    "layout": by_layout,
    "check_digits": by_check_digits,
    "gazetteer": by_gazetteer,
    "cue_word": by_cue_word,
    "surroundings": by_surroundings,
}


def extract_votes_and_features(mention: Mention) -> tuple[list[int], list[int]]:
    """Return the labeler votes and the hashed feature indices for the classifier.

    Besides the votes, the features include the span's kind, shape and context words, which let
    the classifier generalise beyond the labelers.
    """
    votes = [labeler(mention) for labeler in LABELERS.values()]
    shape = re.sub(r"\d", "9", _WORD_PATTERN.sub("a", mention.value))
    span_features = [
        "",
        f"shape={shape}",
        f"length={len(mention.value).bit_length()}",
        f"edges={mention.before[-1:]}|{mention.after[:1]}",
        *(f"before={word}" for word in mention.words_before()),
        *(f"after={word}" for word in _WORD_PATTERN.findall(mention.after.lower())[:1]),
    ]
    feature_names = [f"{mention.kind} {feature}" for feature in span_features]
    feature_names += [
        f"{name}={vote}" for name, vote in zip(LABELERS, votes, strict=True) if vote
    ]
    feature_names.append(f"majority={(sum(votes) > 0) - (sum(votes) < 0)}")
    return votes, sorted(
        {crc32(name.encode()) % FEATURE_COUNT for name in feature_names}
    )

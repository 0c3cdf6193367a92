"""Brute-force reference implementations of the corpus operators."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Mapping
from itertools import combinations


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def compute_base_counts(text: str | None) -> tuple[int, ...]:
    """Count words, their code points, symbols, duplicate lines and words in repeated trigrams."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:], strict=False))
    trigram_counts = Counter(trigrams)
    starts = [
        start for start, trigram in enumerate(trigrams) if trigram_counts[trigram] > 1
    ]
    repeated_positions = {start + offset for start in starts for offset in range(3)}
    symbol_count = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(tokens),
        sum(map(len, tokens)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def shingles(text: str | None) -> set[tuple[str, ...]]:
    tokens = words(re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""))
    return (
        {tuple(tokens[i : i + 5]) for i in range(max(1, len(tokens) - 4))}
        if tokens
        else set()
    )


def are_near(left: set, right: set) -> bool:
    overlap = len(left & right)
    return overlap > 0 and 100 * overlap >= 75 * (len(left) + len(right) - overlap)


def find_connected_components(
    items: Mapping[int, object], has_edge: Callable[..., bool]
) -> dict[int, int]:
    """Map each ID to the smallest ID in its connected component by comparing all pairs."""
    labels = {key: key for key in items}
    for a, b in combinations(items, 2):
        if labels[a] != labels[b] and has_edge(items[a], items[b]):
            low, high = sorted((labels[a], labels[b]))
            labels = {
                key: low if value == high else value for key, value in labels.items()
            }
    return labels


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]


def _extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def _is_card_number(value: str) -> bool:
    digits = _extract_digits(value)[::-1]
    luhn_sum = sum(
        2 * d - 9 * (d > 4) if index % 2 else d for index, d in enumerate(digits)
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


def find_high_confidence_spans(text: str | None) -> list[tuple[str, int, int]]:
    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([\x20-]?[0-9])+", _is_card_number),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 9 <= len(_extract_digits(value)) <= 15,
        ),
    }
    spans = [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def compute_mix_targets(
    sizes: Mapping, weights: Mapping, budget: float, max_epochs: float
) -> dict:
    """Allocate the budget by weight, redistributing until no source exceeds ``max_epochs``."""
    capped: dict = {}
    while True:
        uncapped_weights = {
            source: weights[source] for source in sizes if source not in capped
        }
        remaining = budget * sum(sizes.values()) - sum(capped.values())
        targets = {
            source: remaining * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        over_cap = [
            source
            for source, target in targets.items()
            if target > max_epochs * sizes[source]
        ]
        if not over_cap:
            return capped | targets
        capped |= {source: max_epochs * sizes[source] for source in over_cap}

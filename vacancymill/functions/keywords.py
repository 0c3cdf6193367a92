"""Keyword tagger that matches text against a fixed skill vocabulary without calling a model."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from vacancymill.functions.base import collection_literal
from vacancymill.functions.text import WORD_CHARACTERS, split_words
from vacancymill.rules import Term

_WORD_CHAR_PATTERN = f"[{WORD_CHARACTERS}]"
_CANDIDATES_DDL = "array<struct<place:int,term:string,pattern:string>>"


def _build_word_boundary_pattern(term: Term) -> str:
    """Build a regex that matches the term with a word boundary at each end."""
    flags = "" if term.case_sensitive else "(?iu)"
    lookbehind_op = "!" if re.match(r"\w", term.text[0]) else "="
    lookahead_op = "!" if re.match(r"\w", term.text[-1]) else "="
    return f"{flags}(?={re.escape(term.text)}(?{lookahead_op}{_WORD_CHAR_PATTERN}))(?<{lookbehind_op}{_WORD_CHAR_PATTERN})"


def _index_candidates_by_word(terms: Sequence[Term]) -> dict[str, list[dict]]:
    """Index each term by its longest word, or by the empty string if it contains no words.

    Case-insensitive single-word terms need no regex because the index lookup is sufficient.
    """
    index: dict[str, list[dict]] = {}
    for position, term in enumerate(terms):
        longest_word = max(re.findall(r"\w+", term.text), key=len, default="")
        candidate = {"place": position, "term": term.text}
        if term.case_sensitive or longest_word != term.text:
            candidate["pattern"] = _build_word_boundary_pattern(term)
        index.setdefault(longest_word.lower(), []).append(candidate)
    return index


def tag_skills(text: Column, terms: Sequence[Term]) -> Column:
    """Return the terms that occur in ``text`` between word boundaries, in vocabulary order.

    Terms match independently, so "SQL Server" matches both ``SQL`` and ``SQL Server``. A boundary
    requires a word character on exactly one side, so "C++17" matches ``C++`` but "C++ developer"
    does not. Returns an empty array if nothing matches.

    The text is tokenized once, and only terms whose longest word appears among the tokens are
    checked. This avoids scanning the text once per term.
    """
    index = {"": []} | _index_candidates_by_word([term for term in terms if term.text])
    candidates_by_word = collection_literal(index, f"map<string,{_CANDIDATES_DDL}>")
    # Spark optimizes a long IN list into a hash set. Word characters need no SQL escaping.
    in_list_sql = ", ".join(f"'{word}'" for word in index)
    indexed_words = F.call_function(
        "filter", split_words(text), F.expr(f"word -> word IN ({in_list_sql})")
    )

    lookup_keys = F.array_union(indexed_words, F.array(F.lit("")))
    candidates = F.flatten(
        F.transform(
            lookup_keys, lambda word: F.try_element_at(candidates_by_word, word)
        )
    )
    matches = F.filter(
        candidates,
        lambda candidate: F.isnull(candidate["pattern"])
        | F.regexp_like(text, candidate["pattern"]),
    )
    return F.coalesce(F.sort_array(matches)["term"], F.array())

"""Text expressions: trimming, case folding and literal search."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vacancymill.functions.base import ColumnOrName

# Word characters, for use inside a regex character class.
WORD_CHARACTERS = r"\p{L}\p{N}_"

# All characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
    "\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)


def posting_text(
    title: ColumnOrName = "title", description: ColumnOrName = "description"
) -> Column:
    """Join title and description with a space for skill matching, treating nulls as empty."""
    empty = F.lit("")
    return F.concat(
        F.coalesce(title, empty), F.lit(" "), F.coalesce(description, empty)
    )


def trim_white_space(text: ColumnOrName) -> Column:
    """Trim all Unicode whitespace; Spark's ``trim`` only removes U+0020."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def fold_case(text: ColumnOrName) -> Column:
    """Lowercase each character independently for case-insensitive matching.

    ``lower`` alone expands a dotted capital I into two characters, introducing a word boundary,
    and maps sigma differently depending on its position in the word.
    """
    lowered = F.lower(F.replace(text, F.lit("İ"), F.lit("i")))
    return F.replace(lowered, F.lit("ς"), F.lit("σ"))


def fold_literal(text: str) -> str:
    """Apply the :func:`fold_case` rules to a search term known when the plan is built."""
    return text.replace("İ", "i").lower().replace("ς", "σ")


def split_words(text: ColumnOrName, word_chars: str = WORD_CHARACTERS) -> Column:
    """Split text into lowercase tokens of ``a-z`` and ``word_chars``, keeping empty strings.

    The regex only splits on punctuation, and a plain split handles the far more frequent spaces.
    This takes about half as long as matching every word.
    """
    segments = F.regexp_extract_all(text, F.lit(f"[a-z[ {word_chars}]]+"), 0)
    return F.split(F.lower(F.array_join(segments, " ")), " ")


def mentions(folded_text: Column, folded_name: Column) -> Column:
    """Check whether the name occurs literally with no adjacent ASCII letter or digit.

    Names may be untrusted model output. Because they are lowercase, they cannot contain the
    ``\\E`` that would end regex quoting. The pattern starts with the literal name and applies the
    lookbehind afterwards, which lets the regex engine skip ahead to candidate matches.
    """
    pattern = F.replace(
        F.lit(r"\Q@\E(?![a-z0-9])(?<![a-z0-9]\Q@\E)"), F.lit("@"), folded_name
    )
    return F.regexp_like(folded_text, pattern)


def fingerprint(*texts: ColumnOrName) -> Column:
    """Hash texts with SHA-256 to avoid shuffling long values. Null and empty hash differently."""
    return F.unhex(F.sha2(F.to_json(F.array(*texts)), 256))

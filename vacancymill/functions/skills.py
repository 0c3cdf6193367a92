"""Column expressions that normalise a posting's skills and validate them against its text."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from vacancymill.functions.base import ColumnOrName, as_column, collection_literal, let
from vacancymill.functions.text import (
    fold_case,
    fold_literal,
    mentions,
    trim_white_space,
)
from vacancymill.rules import group_spellings_by_skill


def distinct_skills(skills: ColumnOrName = "skills") -> Column:
    """Return distinct non-null skills in order of first occurrence, or an empty array for null."""
    return F.array_except(F.coalesce(skills, F.array()), F.array(F.lit(None)))


def explode_skills_with_total(skills: ColumnOrName) -> Column:
    """Explode a null-free array into ``skill``, adding one row where ``skill`` is null.

    The null row represents the posting itself, so a single aggregation produces both the
    per-skill metrics and the overall totals.
    """
    return F.explode(F.array_append(skills, F.lit(None).cast("string"))).alias("skill")


def trimmed_skills(skills: ColumnOrName = "skills") -> Column:
    """Trim each skill and drop nulls and blanks. A null array becomes an empty array."""
    trimmed = F.transform(F.coalesce(skills, F.array()), trim_white_space)
    return F.filter(trimmed, lambda name: name != "")


def lookup_alias(name: ColumnOrName, aliases: Mapping[str, str]) -> Column:
    """Look up a trimmed spelling's canonical name, ignoring case. Return null if not found."""
    return F.try_element_at(
        collection_literal(dict(aliases), "map<string,string>"), F.lower(name)
    )


def canonical_name(name: ColumnOrName, aliases: Mapping[str, str]) -> Column:
    """Map a trimmed spelling to its canonical name. Unknown names keep their spelling and case."""
    return F.coalesce(lookup_alias(name, aliases), name)


def canonical_skills(skills: ColumnOrName, aliases: Mapping[str, str]) -> Column:
    """Trim each skill and map it to its canonical name, keeping duplicates."""
    return F.transform(
        trimmed_skills(skills), lambda name: canonical_name(name, aliases)
    )


def lowercase_names(names: ColumnOrName) -> Column:
    return F.transform(names, lambda name: F.lower(name))


def dedupe_skills(skills: ColumnOrName = "skills") -> Column:
    """Deduplicate skills case-insensitively, keeping the first occurrence and dropping nulls."""

    def keep_first_occurrences(names: Column) -> Column:
        return let(
            lowercase_names(names),
            lambda keys: F.filter(
                names, lambda name, index: F.array_position(keys, F.lower(name)) > index
            ),
        )

    return let(as_column(skills), keep_first_occurrences)


def is_mentioned_in_text(
    name: Column, folded_text: Column, aliases: Mapping[str, str]
) -> Column:
    """Check whether the text mentions a canonical name or any of its aliases."""
    spellings_by_skill = {
        skill: [fold_literal(spelling) for spelling in spellings]
        for skill, spellings in group_spellings_by_skill(aliases).items()
    }
    known_spellings = F.try_element_at(
        collection_literal(spellings_by_skill, "map<string,array<string>>"),
        F.lower(name),
    )
    return F.exists(
        F.coalesce(known_spellings, F.array(fold_case(name))),
        lambda spelling: mentions(folded_text, spelling),
    )


def clean_skills(
    skills: ColumnOrName, text: Column, aliases: Mapping[str, str]
) -> Column:
    """Return the distinct canonical skills mentioned in ``text``, in their original order.

    This keeps skills hallucinated by a model out of the statistics. The operation is idempotent,
    and a null array becomes an empty array.
    """
    names = dedupe_skills(canonical_skills(skills, aliases))
    return let(
        F.when(F.array_size(skills) > 0, fold_case(text)),
        lambda folded_text: F.filter(
            names, lambda name: is_mentioned_in_text(name, folded_text, aliases)
        ),
    )

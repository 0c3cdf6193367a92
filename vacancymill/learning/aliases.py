"""Proposes alias entries by finding stored spellings that refer to the same tool.

Spellings are grouped by a normalised key and mapped to the most frequent name in their group.
There are no pairwise comparisons, so the cost is linear in the vocabulary size.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacancymill.functions.skills import lookup_alias, canonical_skills
from vacancymill.operators.frames import first_per_key
from vacancymill.operators.staging import materialize

# Match only interior separators: a leading dot or a trailing ``++`` or ``#`` is part
# of the name.
_SEPARATORS = r"(?<=.)[\p{IsWhite_Space}\p{Pd}._/]+(?=.)"


def learn_affixes(aliases: Mapping[str, str]) -> tuple[set[str], set[str]]:
    """Extract the prefixes and suffixes that known aliases use, such as "apache" and "db"."""
    prefixes, suffixes = set(), set()
    for spelling, canonical in aliases.items():
        name_pattern = re.escape(canonical.lower())
        if prefix_match := re.fullmatch(rf"(.+ ){name_pattern}", spelling):
            prefixes.add(prefix_match[1])
        if suffix_match := re.fullmatch(rf"{name_pattern}([ .].+)", spelling):
            suffixes.add(suffix_match[1])
    return prefixes, suffixes


def _remove_separators(text: Column) -> Column:
    return F.regexp_replace(text, _SEPARATORS, "")


def _name_key(name_col: str, aliases: Mapping[str, str]) -> Column:
    prefixes, suffixes = (
        "|".join(map(re.escape, sorted(affixes))) for affixes in learn_affixes(aliases)
    )
    affix_pattern = rf"\A(?:{prefixes})(?=.)|(?<=.)(?:{suffixes})\z"
    return _remove_separators(F.regexp_replace(F.lower(name_col), affix_pattern, ""))


def propose_aliases(silver: DataFrame, aliases: Mapping[str, str]) -> DataFrame:
    """Propose new ``spelling`` to ``canonical`` mappings for manual review.

    ``differs_by`` is the type of difference: ``case``, ``punctuation`` or ``affix``.
    ``mentions`` counts the stored mentions that would be remapped, and ``canonical_mentions``
    counts those already using the canonical name. Targets of existing aliases remain canonical.
    """
    name_counts = (
        silver.select(F.explode(canonical_skills("skills", aliases)).alias("name"))
        .groupBy("name")
        .count()
        .withColumn("bare", _remove_separators(F.lower("name")))
        .withColumn("is_established", F.col("name").isin(sorted(set(aliases.values()))))
    )
    # An affix is only recognised by its separator, so "nodejs" takes its key from "Node.js".
    key = _name_key("name", aliases)
    keys = name_counts.groupBy("bare").agg(
        F.min_by(key, F.struct(F.length(key), key)).alias("key")
    )
    names = materialize(name_counts.join(keys, "bare"))
    canonical_names = first_per_key(
        names, ["key"], [F.desc("is_established"), F.desc("count"), "name"]
    )
    spelling = F.col("spelling")
    target = F.lower("canonical")
    differs_by = (
        F.when(spelling == target, "case")
        .when(_remove_separators(spelling) == _remove_separators(target), "punctuation")
        .otherwise("affix")
    )
    return (
        names.where(~F.col("is_established") & F.isnull(lookup_alias("name", aliases)))
        .join(
            canonical_names.selectExpr(
                "key", "name AS canonical", "count AS canonical_mentions"
            ),
            "key",
        )
        .where("name != canonical")
        .groupBy(F.lower("name").alias("spelling"), "canonical", "canonical_mentions")
        .agg(F.sum("count").alias("mentions"))
        .select(
            "spelling",
            "canonical",
            differs_by.alias("differs_by"),
            "mentions",
            "canonical_mentions",
        )
    )

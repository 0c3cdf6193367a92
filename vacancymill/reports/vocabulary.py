"""Reports for maintaining the keyword vocabulary and skill aliases."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacancymill.functions.base import collection_literal, let
from vacancymill.functions.filters import has_model_skills
from vacancymill.functions.keywords import tag_skills
from vacancymill.functions.measures import percent
from vacancymill.functions.skills import (
    lookup_alias,
    canonical_skills,
    is_mentioned_in_text,
    lowercase_names,
    trimmed_skills,
)
from vacancymill.functions.text import (
    fold_case,
    mentions,
    posting_text,
    trim_white_space,
)
from vacancymill.operators.frames import create_literal_df
from vacancymill.operators.phrases import find_phrases, match_phrases
from vacancymill.operators.staging import materialize
from vacancymill.rules import Rules, group_spellings_by_skill


def summarize_skill_spellings(
    silver: DataFrame, aliases: Mapping[str, str]
) -> DataFrame:
    """Map each stored spelling to its canonical name and count that name's case variants."""
    trimmed = trim_white_space("stored_skill")
    spellings = materialize(
        silver.select(F.explode("skills").alias("stored_skill"))
        .groupBy("stored_skill")
        .agg(F.count("*").alias("mentions"))
        .withColumn("alias", lookup_alias(trimmed, aliases))
        .withColumn("canonical", F.coalesce("alias", trimmed))
        .withColumn("caseless", F.lower("canonical"))
    ).where(trimmed != "")
    variant_counts = spellings.groupBy("caseless").agg(
        F.count_distinct("canonical").alias("case_variants")
    )
    return spellings.join(variant_counts, "caseless").selectExpr(
        "stored_skill",
        "canonical",
        "alias IS NOT NULL AS aliased",
        "mentions",
        "case_variants",
    )


def summarize_alias_usage(postings: DataFrame, aliases: Mapping[str, str]) -> DataFrame:
    """List each aliased skill's spellings with its total and variant-only posting counts."""
    skills = create_literal_df(
        postings.sparkSession,
        [
            {"skill": skill, "spellings": skill_spellings}
            for skill, skill_spellings in group_spellings_by_skill(aliases).items()
        ],
        "skill string, spellings array<string>",
    )
    spellings = skills.select("skill", F.explode("spellings").alias("name"))
    counts = (
        match_phrases(postings, "job_id", posting_text(), spellings)
        .join(spellings, "name")
        .groupBy("job_id", "skill")
        .agg(F.expr("bool_and(name != skill) AS variant_only"))
        .groupBy("skill")
        .agg(
            F.count("*").alias("postings"),
            F.count_if("variant_only").alias("variant_only_postings"),
        )
    )
    return skills.join(counts, "skill", "left").fillna(0)


def count_ungrounded_skills(silver: DataFrame, aliases: Mapping[str, str]) -> DataFrame:
    """Count how often each stored skill is absent from its posting's text."""
    skill_names = lowercase_names(canonical_skills("skills", aliases))
    grounding_results = let(
        fold_case(posting_text()),
        lambda text: F.transform(
            skill_names,
            lambda name: F.struct(
                name.alias("skill"),
                is_mentioned_in_text(name, text, aliases).alias("grounded"),
            ),
        ),
    )
    return (
        silver.select("skills_source", F.inline(grounding_results))
        .groupBy("skills_source", "skill")
        .agg(
            F.count("*").alias("mentions"),
            F.expr("count_if(NOT grounded) AS ungrounded"),
        )
        .withColumn("ungrounded_pct", percent("ungrounded", "mentions"))
    )


def tagger_model_agreement(silver: DataFrame, rules: Rules) -> DataFrame:
    """Count model-enriched postings where the tagger, the model or both found each keyword."""
    terms_by_lowercase: dict[str, list[str]] = {}
    for term in rules.terms:
        terms_by_lowercase.setdefault(term.text.lower(), []).append(term.text)
    term_lookup = collection_literal(terms_by_lowercase, "map<string,array<string>>")
    model_terms = F.transform(
        canonical_skills("skills", rules.aliases),
        lambda name: F.try_element_at(term_lookup, F.lower(name)),
    )

    counts = (
        silver.where(has_model_skills())
        .select(
            tag_skills(posting_text(), rules.terms).alias("by_tagger"),
            F.flatten(F.array_compact(model_terms)).alias("by_model"),
        )
        .withColumn("term", F.explode(F.array_union("by_tagger", "by_model")))
        .selectExpr(
            "term",
            "array_contains(by_tagger, term) AS tagger",
            "array_contains(by_model, term) AS model",
        )
        .groupBy("term")
        .agg(
            F.expr("count_if(tagger AND model) AS both_found"),
            F.expr("count_if(NOT model) AS tagger_only"),
            F.expr("count_if(NOT tagger) AS model_only"),
        )
    )
    terms = create_literal_df(
        silver.sparkSession,
        [{"term": term.text} for term in rules.terms],
        "term string",
    )
    agreement = F.expr("try_divide(both_found, both_found + tagger_only + model_only)")
    return (
        terms.join(counts, "term", "left").fillna(0).withColumn("agreement", agreement)
    )


def get_confirmed_skills(silver: DataFrame) -> DataFrame:
    """Return distinct model-extracted skills found in their posting's text, as lowercase ``name``."""
    confirmed_skills = let(
        fold_case(posting_text()),
        lambda text: F.filter(
            lowercase_names(trimmed_skills()),
            lambda name: mentions(text, fold_case(name)),
        ),
    )
    return (
        silver.where(has_model_skills())
        .select(F.explode(confirmed_skills).alias("name"))
        .distinct()
    )


def tag_with_confirmed_skills(postings: DataFrame, silver: DataFrame) -> DataFrame:
    """Tag postings using all model-confirmed skills as the vocabulary, with no model calls."""
    tagged = find_phrases(
        postings, "job_id", posting_text(), get_confirmed_skills(silver)
    )
    return tagged.withColumnRenamed("names", "skills")

"""Skill demand trends. ``silver_with_day`` is the silver table with an ingest ``day`` column."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vacancymill.functions.base import collection_literal, date_literal
from vacancymill.functions.filters import has_model_skills
from vacancymill.functions.measures import coalesce_zero, percent
from vacancymill.functions.skills import (
    canonical_skills,
    distinct_skills,
    lowercase_names,
    explode_skills_with_total,
)
from vacancymill.operators.staging import materialize, materialize_with_metrics
from vacancymill.plans.gold import CATEGORY_KEYS
from vacancymill.reports.skill_network import count_postings_per_skill
from vacancymill.rules import FOCUS_ROLE, Rules

CORE_SKILL_COUNT = 15
RECENT_DAYS = 28


def skill_growth(silver_with_day: DataFrame) -> DataFrame:
    """Compute month-over-month growth in each skill's share of new postings."""
    month_keys = ["month", *CATEGORY_KEYS]
    counts = materialize(
        silver_with_day.where("category IS NOT NULL")
        .select(
            F.trunc("day", "month").alias("month"),
            *CATEGORY_KEYS,
            explode_skills_with_total(distinct_skills()),
        )
        .groupBy(*month_keys, "skill")
        .count()
    )
    skill_window = Window.partitionBy(*CATEGORY_KEYS, "skill").orderBy("month")
    is_consecutive_month = F.lag("month").over(skill_window) == F.add_months(
        "month", -1
    )
    counts = counts.withColumn(
        "before", F.when(is_consecutive_month, F.lag("count").over(skill_window))
    )

    totals = counts.where("skill IS NULL").selectExpr(
        *month_keys, "count AS total_postings", "before AS total_before"
    )
    previous_pct = F.when(
        F.isnotnull("total_before"), percent(coalesce_zero("before"), "total_before")
    )
    return (
        counts.where("skill IS NOT NULL")
        .join(totals, month_keys)
        .select(
            *month_keys,
            "skill",
            F.col("count").alias("posting_count"),
            "total_postings",
            percent("count", "total_postings").alias("pct_of_postings"),
            previous_pct.alias("previous_pct"),
        )
        .withColumn("growth_ratio", F.try_divide("pct_of_postings", "previous_pct"))
    )


def core_skills(
    silver: DataFrame, role: str = FOCUS_ROLE, top_n: int = CORE_SKILL_COUNT
) -> list[str]:
    """Return the ``top_n`` skills for ``role``, ranked by posting count."""
    skill_counts = count_postings_per_skill(silver.where(F.col("role_type") == role))
    return [
        row.skill
        for row in skill_counts.orderBy(F.desc("postings"), "skill").take(top_n)
    ]


def compute_skill_crossover(
    silver_with_day: DataFrame, core_skill_names: list[str], role: str = FOCUS_ROLE
) -> DataFrame:
    """Count the postings for other roles that list a core skill of ``role``, by month."""
    matched_skills = F.array_intersect(
        "skills", collection_literal(core_skill_names, "array<string>")
    )
    return (
        silver_with_day.where(F.col("role_type") != role)
        .select(
            F.trunc("day", "month").alias("month"),
            *CATEGORY_KEYS,
            F.posexplode_outer(matched_skills).alias("index", "skill"),
        )
        .groupBy("month", *CATEGORY_KEYS)
        .agg(
            F.expr("count_if(index IS NULL OR index = 0) AS postings"),
            F.expr("count_if(index = 0) AS core_postings"),
            F.array_size(F.collect_set("skill")).cast("bigint").alias("core_skills"),
        )
        .withColumn("core_pct", percent("core_postings", "postings"))
    )


def find_emerging_skills(silver_with_day: DataFrame, rules: Rules) -> DataFrame:
    """Find model-extracted skills that are missing from the keyword vocabulary.

    Returns each skill's first and last seen dates, and its posting and employer counts.
    """
    known_terms = collection_literal(
        [term.text.lower() for term in rules.terms], "array<string>"
    )
    new_skills = F.filter(
        F.array_distinct(lowercase_names(canonical_skills("skills", rules.aliases))),
        lambda name: ~F.array_contains(known_terms, name),
    )
    # Keep postings with no new skill (under a null company), since they count toward last_day.
    daily_counts, metrics = materialize_with_metrics(
        silver_with_day.where(has_model_skills())
        .select("day", "company", F.explode_outer(new_skills).alias("skill"))
        .groupBy("skill", "day", F.expr("if(skill IS NULL, NULL, company) AS company"))
        .count(),
        last_day=F.max("day"),
    )
    is_recent = F.date_diff(date_literal(metrics["last_day"]), "day") < RECENT_DAYS
    return (
        daily_counts.where("skill IS NOT NULL")
        .groupBy("skill")
        .agg(
            F.sum("count").alias("postings"),
            F.min("day").alias("first_seen"),
            F.max("day").alias("last_seen"),
            F.count_distinct("company").alias("employers"),
            F.sum(F.when(is_recent, F.col("count")).otherwise(0)).alias(
                "recent_postings"
            ),
        )
    )


def compute_monthly_truncation_rate(silver: DataFrame) -> DataFrame:
    """Compute the monthly share of postings with a truncated description.

    Skill trends are only comparable across months if this rate is stable.
    """
    return (
        silver.select(
            F.trunc("created", "month").alias("month"),
            *CATEGORY_KEYS,
            F.expr("endswith(description, '…') IS TRUE AS is_cut"),
            F.array_size(distinct_skills()).alias("skill_count"),
        )
        .groupBy("month", *CATEGORY_KEYS)
        .agg(
            F.count("*").alias("postings"),
            F.count_if("is_cut").alias("truncated_postings"),
            percent(F.count_if("is_cut"), F.count("*")).alias("truncated_pct"),
            F.expr("avg(skill_count) FILTER (WHERE is_cut) AS avg_skills_truncated"),
            F.expr("avg(skill_count) FILTER (WHERE NOT is_cut) AS avg_skills_other"),
        )
    )

"""Approximate metrics computed with mergeable, bounded-size sketches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vacancymill.functions.skills import distinct_skills
from vacancymill.reports.salaries import filter_postings_with_salary

# 2^14 HyperLogLog registers give a standard error of 0.8%; small sets are counted almost exactly.
_REGISTER_BITS = 14

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_SKETCH_ACCURACY = 2_000

# Tracking this many items keeps the frequent-items sketch error below 0.1% of the total count.
_MAX_ITEMS_TRACKED = 10_000


def _distinct_sketch(col_name: str) -> Column:
    """Build a HyperLogLog sketch, hashing values first so that empty strings are not skipped."""
    return F.hll_sketch_agg(
        F.when(F.isnotnull(col_name), F.xxhash64(col_name)), _REGISTER_BITS
    )


def salary_quantiles(silver_df: DataFrame) -> DataFrame:
    """Estimate the 10th, 50th and 90th salary midpoint percentiles by country and skill."""
    quantiles = F.percentile_approx(
        "midpoint", [0.1, 0.5, 0.9], _QUANTILE_SKETCH_ACCURACY
    )
    return (
        filter_postings_with_salary(silver_df)
        .withColumn("skill", F.explode(distinct_skills()))
        .groupBy("country", "skill")
        .agg(F.count("*").alias("postings"), quantiles.alias("pay"))
        .selectExpr(
            "country",
            "skill",
            "postings",
            "pay[0] AS p10",
            "pay[1] AS p50",
            "pay[2] AS p90",
        )
    )


def employers_per_skill(silver_df: DataFrame) -> DataFrame:
    """Estimate distinct employers per skill to distinguish broad from single-employer demand."""
    return (
        silver_df.withColumn("skill", F.explode(distinct_skills()))
        .groupBy("country", "skill")
        .agg(
            F.count("*").alias("postings"),
            F.hll_sketch_estimate(_distinct_sketch("company")).alias("employers"),
        )
    )


def active_postings(arrivals_df: DataFrame) -> DataFrame:
    """Estimate distinct postings delivered in rolling 7- and 28-day windows from daily sketches."""
    date_window = Window.partitionBy("country").orderBy(F.unix_date("ingest_date"))

    def estimate_active_count(window_days: int) -> Column:
        merged_sketch = F.hll_union_agg("sketch").over(
            date_window.rangeBetween(1 - window_days, 0)
        )
        return F.hll_sketch_estimate(merged_sketch).alias(f"active_{window_days}d")

    return (
        arrivals_df.where("job_id IS NOT NULL")
        .selectExpr(
            "arrival_seq", "job_id", "country", "to_date(ingested_at) AS ingest_date"
        )
        .distinct()
        .groupBy("country", "ingest_date")
        .agg(
            F.count("*").alias("deliveries"), _distinct_sketch("job_id").alias("sketch")
        )
        .select(
            "country",
            "ingest_date",
            "deliveries",
            estimate_active_count(7),
            estimate_active_count(28),
        )
    )


def frequent_skills(silver_df: DataFrame) -> DataFrame:
    """Return skills with at least 1% of a country's mentions; some above 0.5% may also appear."""
    top_k_skills = F.expr(f"approx_top_k(skill, 200, {_MAX_ITEMS_TRACKED})")
    return (
        silver_df.select("country", F.explode("skills").alias("skill"))
        .where("skill IS NOT NULL")
        .groupBy("country")
        .agg(top_k_skills.alias("leaders"), F.count("*").alias("total_mentions"))
        .selectExpr("country", "inline(leaders) AS (skill, mentions)", "total_mentions")
        .where("mentions >= 0.0075 * total_mentions")
    )

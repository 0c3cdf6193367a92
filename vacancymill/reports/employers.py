"""Employer activity and similarity reports. Postings may be heavily skewed toward one agency."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vacancymill.functions.measures import percent
from vacancymill.functions.skills import distinct_skills
from vacancymill.functions.text import fingerprint
from vacancymill.operators.frames import join_null_safe, top_n_per_key
from vacancymill.operators.neighbors import find_nearest_sets
from vacancymill.operators.ordered import (
    OrderedGroups,
    next_row,
    previous_row,
    remaining_min,
    row_number,
    running_max,
)
from vacancymill.plans.bronze import ARRIVAL_ORDER
from vacancymill.plans.gold import CATEGORY_KEYS
from vacancymill.reports.dashboard import DEFAULT_TOP_N


def _normalize_name(name: str) -> Column:
    return F.lower(F.trim(name))


def top_employers(bronze_df: DataFrame, top_n: int = DEFAULT_TOP_N) -> DataFrame:
    """Return each segment's top employers by posting count, with their share of its postings."""
    employers_df = (
        bronze_df.where("trim(company) != ''")
        .groupBy(*CATEGORY_KEYS, _normalize_name("company").alias("employer"))
        .agg(F.count("*").alias("postings"))
    )
    totals_df = employers_df.groupBy(CATEGORY_KEYS).agg(
        F.sum("postings").alias("total")
    )
    top_employers_df = top_n_per_key(
        employers_df,
        CATEGORY_KEYS,
        [F.desc("postings"), "employer"],
        top_n,
        "employer_rank",
    )
    running_total = F.sum("postings").over(
        Window.partitionBy(CATEGORY_KEYS).orderBy("employer_rank")
    )
    return join_null_safe(top_employers_df, totals_df, CATEGORY_KEYS).select(
        *CATEGORY_KEYS,
        "employer",
        "employer_rank",
        "postings",
        percent("postings", "total").alias("pct_of_postings"),
        percent(running_total, "total").alias("cumulative_pct"),
    )


def repost_chains(bronze_df: DataFrame, max_gap_days: int = 30) -> DataFrame:
    """Link reposts of the same vacancy under different job ids.

    Postings are matched on country, company, title and location; a posting missing any of these is
    never matched. Consecutive matches at most ``max_gap_days`` apart form a chain.
    """
    match_cols = ("company", "title", "location")
    has_match_values = F.expr(
        " AND ".join(f"trim({col_name}) != ''" for col_name in match_cols)
    )
    vacancy_key = F.when(
        has_match_values, fingerprint("country", *map(_normalize_name, match_cols))
    )
    postings_df = bronze_df.select(
        vacancy_key.otherwise(fingerprint("job_id")).alias("vacancy"),
        "ingested_at",
        "job_id",
    )

    def is_chain_boundary(neighbor_col: str) -> Column:
        gap_days = F.abs(F.date_diff("ingested_at", f"{neighbor_col}.ingested_at"))
        return F.isnull(neighbor_col) | (gap_days > max_gap_days)

    chains = (
        OrderedGroups.of(postings_df, ["vacancy"], ["ingested_at", "job_id"])
        .with_measures(
            before=previous_row("ingested_at"),
            after=next_row("ingested_at"),
            place=row_number(),
        )
        .with_measures(
            head=running_max(
                F.when(is_chain_boundary("before"), F.struct("place", "job_id"))
            ),
            last_place=remaining_min(
                F.when(is_chain_boundary("after"), F.col("place"))
            ),
        )
    )
    return chains.rows.selectExpr(
        "job_id",
        "head.job_id AS first_job_id",
        "place - head.place AS repost_no",
        "last_place - head.place + 1 AS chain_size",
    )


def listing_activity(arrivals_df: DataFrame) -> DataFrame:
    """Compute each employer's average listing duration and peak daily count of open postings.

    Openings and closings are pre-aggregated by employer and day before computing the running total,
    so even the largest employer's window partition has at most one row per calendar day.
    """
    listings_df = (
        arrivals_df.where("job_id IS NOT NULL")
        .select("job_id", "company", *ARRIVAL_ORDER)
        .distinct()
        .groupBy("job_id")
        .agg(
            F.min_by("company", F.struct(*ARRIVAL_ORDER)).alias("company"),
            F.count("*").alias("deliveries"),
            F.to_date(F.min("ingested_at")).alias("opened"),
            F.date_add(F.max("ingested_at"), 1).alias("gone"),
        )
    )
    daily_changes_df = (
        listings_df.selectExpr("*", "stack(2, opened, 1, gone, -1) AS (day, change)")
        .groupBy("company", "day")
        .agg(
            F.sum("change").alias("change"),
            F.expr("count_if(change = 1) AS postings"),
            F.expr("sum(deliveries) FILTER (WHERE change = 1) AS deliveries"),
            F.expr(
                "sum(date_diff(gone, opened)) FILTER (WHERE change = 1) AS days_open"
            ),
        )
    )
    return (
        daily_changes_df.withColumn(
            "open", F.sum("change").over(Window.partitionBy("company").orderBy("day"))
        )
        .groupBy("company")
        .agg(
            F.sum("postings").alias("postings"),
            F.sum("deliveries").alias("deliveries"),
            F.expr("sum(days_open) / sum(postings) AS avg_days_open"),
            F.max("open").alias("peak_open"),
            F.expr("min_by(day, struct(-open, day)) AS peak_date"),
        )
    )


def similar_employers(
    silver_df: DataFrame, top_n: int = 5, min_skills: int = 10
) -> DataFrame:
    """Find nearest neighbors by skill set for each employer with at least ``min_skills`` skills."""
    employer_skills_df = silver_df.where("company IS NOT NULL").select(
        F.col("company").alias("owner"), F.explode(distinct_skills()).alias("item")
    )
    return find_nearest_sets(employer_skills_df, top_n, min_skills).selectExpr(
        "owner AS company", "neighbor", "neighbor_rank", "similarity"
    )

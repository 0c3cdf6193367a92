"""Pipeline health checks for processing backlog, missing data and model usage."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vacancymill.functions.filters import awaits_role, awaits_skills, has_model_skills
from vacancymill.functions.measures import coalesce_zero
from vacancymill.functions.replies import has_reply, was_rate_limited
from vacancymill.functions.text import fingerprint
from vacancymill.operators.frames import union_all
from vacancymill.plans.enrichment import SOURCE_KEYWORDS
from vacancymill.rules import OTHER_ROLE
from vacancymill.sources.model import Quota


def layer_reconciliation(bronze_df: DataFrame, silver_df: DataFrame) -> DataFrame:
    """Reconcile bronze and silver, counting pending, orphaned, matching and mismatched postings."""
    text_hash = fingerprint("title", "description", "location", "company").alias(
        "texts"
    )
    copied_fields = F.struct(
        "country", "category", "salary_min", "salary_max", text_hash
    )
    state_sql = """CASE WHEN copy IS NULL THEN 'pending' WHEN source IS NULL THEN 'orphan'
                    WHEN source = copy THEN 'matches' ELSE 'differs' END"""
    return (
        bronze_df.select("job_id", "ingested_at", copied_fields.alias("source"))
        .join(silver_df.select("job_id", copied_fields.alias("copy")), "job_id", "full")
        .selectExpr(
            "coalesce(source, copy) AS known", f"{state_sql} AS state", "ingested_at"
        )
        .groupBy("known.country", "known.category", "state")
        .agg(
            F.count("*").alias("postings"),
            F.min("ingested_at").alias("oldest_ingested_at"),
        )
    )


def snapshot_gaps(history_by_table: Mapping[str, DataFrame]) -> DataFrame:
    """Find each segment's missing snapshot date ranges, up to its table's latest snapshot date."""
    snapshots_df = union_all(
        history_df.select(
            F.lit(table_name).alias("table_name"),
            "country",
            F.col(
                "role_type" if "role_type" in history_df.columns else "category"
            ).alias("segment"),
            "snapshot_date",
        )
        for table_name, history_df in history_by_table.items()
    ).distinct()
    latest_dates_df = snapshots_df.groupBy("table_name").agg(
        F.max("snapshot_date").alias("latest")
    )

    series_keys = ["table_name", "country", "segment"]
    next_date = F.lead("snapshot_date").over(
        Window.partitionBy(series_keys).orderBy("snapshot_date")
    )
    return (
        snapshots_df.withColumn("resumed", next_date)
        .join(latest_dates_df, "table_name")
        .withColumn("gap_end", F.coalesce(F.date_sub("resumed", 1), "latest"))
        .where("gap_end > snapshot_date")
        .selectExpr(
            *series_keys,
            "date_add(snapshot_date, 1) AS gap_start",
            "gap_end",
            "date_diff(gap_end, snapshot_date) AS missing_days",
            "resumed IS NULL AS still_open",
        )
    )


def enrichment_coverage(silver_df: DataFrame) -> DataFrame:
    """Count postings by skill source and backfill status for each run date and country."""
    return silver_df.groupBy(
        F.to_date("transformed_at").alias("run_date"), "country"
    ).agg(
        F.count("*").alias("postings"),
        F.count_if(has_model_skills()).alias("llm_rows"),
        F.count_if(F.col("skills_source") == SOURCE_KEYWORDS).alias("regex_rows"),
        F.count_if(awaits_skills()).alias("untracked_rows"),
        F.count_if(F.isnull("skills")).alias("null_lists"),
        F.count_if(F.array_size("skills") == 0).alias("empty_lists"),
        F.count_if(awaits_role()).alias("role_pending"),
        F.count_if(F.col("role_type") == OTHER_ROLE).alias("role_other"),
    )


def quota_usage(calls_df: DataFrame, quota: Quota) -> DataFrame:
    """Compare each day's model usage with the daily request and per-minute token limits."""
    per_minute_df = (
        calls_df.select(
            "call_id",
            "called_at",
            has_reply().alias("answered"),
            was_rate_limited().alias("rate_limited"),
            coalesce_zero("total_tokens").alias("tokens"),
        )
        .distinct()
        .groupBy(
            F.to_date("called_at").alias("call_date"),
            F.hour("called_at"),
            F.minute("called_at"),
        )
        .agg(
            F.count("*").alias("calls"),
            F.count_if("answered").alias("answered"),
            F.count_if("rate_limited").alias("rate_limited"),
            F.sum("tokens").alias("tokens"),
        )
    )
    return per_minute_df.groupBy("call_date").agg(
        F.sum("calls").alias("calls"),
        F.sum("answered").alias("answered"),
        F.sum("rate_limited").alias("rate_limited"),
        F.expr("sum(calls - answered - rate_limited) AS failed"),
        F.sum("tokens").alias("tokens"),
        F.max("tokens").alias("peak_minute_tokens"),
        F.count_if(F.col("tokens") > quota.tokens_per_minute).alias(
            "minutes_over_limit"
        ),
        (F.sum("calls") > quota.requests_per_day).alias("over_daily_limit"),
    )

"""Streaming aggregates that are upserted as they change.

Salary and weekly skill aggregates use Spark's state store, with one entry per group. Each
micro-batch writes full values rather than deltas, so the writes are idempotent. Model calls must be
deduplicated first, which would need one state entry per call, so their aggregates are instead
merged into the stored values exactly once.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacancymill.functions.keywords import tag_skills
from vacancymill.functions.measures import coalesce_zero, percent
from vacancymill.functions.replies import was_rate_limited
from vacancymill.functions.skills import explode_skills_with_total
from vacancymill.functions.text import posting_text
from vacancymill.operators.staging import materialize_with_metrics
from vacancymill.plans.gold import salaries
from vacancymill.rules import Term
from vacancymill.schemas import BRONZE, MODEL_CALLS, SALARY_HISTORY, SILVER, TableSpec
from vacancymill.sources.model import DEFAULT_WAIT_S
from vacancymill.sources.sinks import upsert
from vacancymill.sources.warehouse import Warehouse
from vacancymill.streaming.runner import FileStreamSource, MicroBatch, run_available_now

RUNNING_SALARIES = TableSpec(
    "running_salaries",
    SALARY_HISTORY.without("snapshot_date", "aggregated_at").ddl,
    key=("category", "country"),
)

WEEKLY_SKILL_DEMAND = TableSpec(
    "weekly_skill_demand",
    """week_start date, country string, skill string, skill_posting_count bigint,
    total_postings bigint, pct_of_postings double""",
    key=("week_start", "country", "skill"),
    dated_by="week_start",
)

RATE_LIMIT_WINDOWS = TableSpec(
    "rate_limit_windows",
    """window_start timestamp_ntz, task string, calls bigint, rate_limited bigint, tokens bigint,
    max_wait_s double""",
    key=("window_start", "task"),
    dated_by="window_start",
)

SEEN_CALLS = replace(MODEL_CALLS.without("job_id", "reply"), name="seen_calls")


def track_salaries(warehouse: Warehouse, source: FileStreamSource) -> None:
    """Update the cumulative salary aggregates from silver without rereading older postings."""
    table = warehouse[RUNNING_SALARIES]
    salaries_df = salaries(source.read(warehouse.spark, SILVER))
    run_available_now(
        warehouse,
        table.spec.name,
        salaries_df,
        lambda batch: upsert(table, batch.rows),
        "update",
    )


def _assign_sliding_windows(calls_df: DataFrame) -> DataFrame:
    """Expand each call into two ``rate_limit_windows`` rows, one per sliding window it falls in."""
    wait_s = F.when(
        was_rate_limited(), F.coalesce("retry_after_s", F.lit(DEFAULT_WAIT_S))
    )
    return calls_df.select(
        F.window("called_at", "60 minutes", "30 minutes")["start"].alias(
            "window_start"
        ),
        "task",
        F.lit(1).alias("calls"),
        was_rate_limited().cast("int").alias("rate_limited"),
        coalesce_zero("total_tokens").alias("tokens"),
        wait_s.alias("max_wait_s"),
    )


def _aggregate_windows(windows_df: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("calls", "rate_limited", "tokens"))
    max_wait_s = F.max("max_wait_s").alias("max_wait_s")
    return windows_df.groupBy(*RATE_LIMIT_WINDOWS.key).agg(*sums, max_wait_s)


def track_rate_limits(warehouse: Warehouse, source: FileStreamSource) -> None:
    """Count calls, rate-limited calls and tokens in one-hour windows sliding every 30 minutes."""
    table = warehouse[RATE_LIMIT_WINDOWS]
    seen_table = warehouse[SEEN_CALLS]

    def process_batch(batch: MicroBatch) -> None:
        if batch.was_applied_to(seen_table):
            return
        staged_calls = batch.unseen(batch.rows, seen_table)
        # Commit the aggregates first: until the IDs are committed, a replay finds the same new rows.
        if not batch.was_applied_to(table):
            days = {
                day - timedelta(offset)
                for day in staged_calls.days
                for offset in (0, 1)
            }
            staged_windows = table.write(
                _aggregate_windows(
                    table.read(days).unionByName(
                        _assign_sliding_windows(staged_calls.rows)
                    )
                )
            )
            table.publish(staged_windows, replacing=days, progress=batch.progress)
        seen_table.publish(staged_calls, progress=batch.progress)

    calls_df = source.read(warehouse.spark, MODEL_CALLS).select(SEEN_CALLS.columns)
    run_available_now(warehouse, table.spec.name, calls_df, process_batch)


def track_weekly_skills(
    warehouse: Warehouse, source: FileStreamSource, terms: Sequence[Term]
) -> None:
    """Tag incoming bronze postings and update each skill's weekly percentage of postings."""
    table = warehouse[WEEKLY_SKILL_DEMAND]
    key_cols = list(table.spec.key)
    counts_df = (
        source.read(warehouse.spark, BRONZE)
        .select(
            F.trunc(F.to_date("ingested_at"), "week").alias("week_start"),
            "country",
            explode_skills_with_total(tag_skills(posting_text(), terms)),
        )
        .groupBy(key_cols)
        .agg(F.count("*").alias("skill_posting_count"))
    )

    def process_batch(batch: MicroBatch) -> None:
        # An updated total also changes the percentages of skills absent from this batch.
        changed_df, metrics = materialize_with_metrics(
            batch.rows, weeks=F.collect_set("week_start")
        )
        unchanged_df = table.read(metrics["weeks"]).join(
            changed_df, key_cols, "left_anti"
        )
        totals_df = changed_df.where("skill IS NULL").selectExpr(
            "week_start", "country", "skill_posting_count AS total_postings"
        )
        demand_df = (
            unchanged_df.select(changed_df.columns)
            .unionByName(changed_df.where("skill IS NOT NULL"))
            .join(totals_df, ["week_start", "country"])
            .withColumn(
                "pct_of_postings", percent("skill_posting_count", "total_postings")
            )
        )
        upsert(table, demand_df)

    run_available_now(warehouse, table.spec.name, counts_df, process_batch, "update")

"""Build the four daily gold snapshots: demand, salaries, skills by category and skills by role.

Snapshots are cumulative: they cover all of silver, and postings never expire. Each uses partial
aggregation over a few narrow columns, so only aggregates are shuffled, regardless of segment size.
Postings without a category are excluded from the category snapshots because keys cannot be null.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacancymill.functions.base import date_literal, timestamp_literal, utc_now
from vacancymill.functions.filters import has_salary, has_tech_role, ingested_on
from vacancymill.functions.measures import percent, salary_midpoint
from vacancymill.operators.staging import run_concurrently
from vacancymill.rules import Role
from vacancymill.schemas import (
    BRONZE,
    DEMAND_HISTORY,
    ROLE_SKILL_HISTORY,
    SALARY_HISTORY,
    SILVER,
    SKILL_HISTORY,
    TableSpec,
)
from vacancymill.sources.sinks import write_checked
from vacancymill.sources.tables import StagedBatch
from vacancymill.sources.warehouse import Warehouse

CATEGORY_KEYS = ["country", "category"]
ROLE_KEYS = ["country", "role_type"]


def count_arrivals_by_day(bronze: DataFrame) -> DataFrame:
    """Count bronze postings per ``ingest_date``, category and country."""
    ingest_date = F.to_date("ingested_at").alias("ingest_date")
    return bronze.groupBy(ingest_date, "category", "country").agg(
        F.count("*").alias("new_postings")
    )


def count_arrivals_on_day(bronze: DataFrame, ingest_date: date | None) -> DataFrame:
    """Count bronze postings ingested on ``ingest_date``, per category and country."""
    new_postings = bronze.where(ingested_on(ingest_date))
    return new_postings.groupBy(CATEGORY_KEYS).agg(
        F.count("*").alias("new_postings_today")
    )


def count_postings_by_segment(
    postings: DataFrame, segment_keys: Sequence[str]
) -> DataFrame:
    return postings.groupBy(*segment_keys).agg(F.count("*").alias("total_postings"))


def count_skill_mentions(postings: DataFrame, segment_keys: Sequence[str]) -> DataFrame:
    """Count skill mentions per segment, without normalizing or deduplicating the stored lists."""
    return (
        postings.select(F.explode("skills").alias("skill"), *segment_keys)
        .where("skill IS NOT NULL")
        .groupBy("skill", *segment_keys)
        .agg(F.count("*").alias("skill_posting_count"))
    )


def compute_skill_shares(postings: DataFrame, segment_keys: Sequence[str]) -> DataFrame:
    """Compute skill mentions as a percentage of segment postings, including those with no skills."""
    return (
        count_skill_mentions(postings, segment_keys)
        .join(count_postings_by_segment(postings, segment_keys), list(segment_keys))
        .withColumn("pct_of_postings", percent("skill_posting_count", "total_postings"))
    )


def demand(
    silver: DataFrame, bronze: DataFrame, snapshot_date: date | None
) -> DataFrame:
    """Join silver totals to the day's bronze counts. Segments found only in bronze are omitted."""
    return (
        count_postings_by_segment(silver.where("category IS NOT NULL"), CATEGORY_KEYS)
        .join(count_arrivals_on_day(bronze, snapshot_date), CATEGORY_KEYS, "left")
        .fillna({"new_postings_today": 0})
    )


def salaries(silver: DataFrame) -> DataFrame:
    """Average the salaries of postings with both bounds, including predicted salaries.

    Countries are aggregated separately because their currencies differ. Supports streaming input.
    """
    return (
        silver.where(has_salary() & F.isnotnull("category"))
        .groupBy("category", "country")
        .agg(
            F.count("*").alias("total_salary_postings"),
            F.count_if("salary_is_predicted").alias("posting_count_predicted"),
            F.avg(salary_midpoint()).alias("avg_midpoint"),
            F.avg("salary_min").alias("avg_salary_min"),
            F.avg("salary_max").alias("avg_salary_max"),
        )
    )


def skills_by_category(silver: DataFrame) -> DataFrame:
    return compute_skill_shares(silver.where("category IS NOT NULL"), CATEGORY_KEYS)


def skills_by_role(silver: DataFrame, roles: Sequence[Role]) -> DataFrame:
    """Compute skill shares for tech roles only, since the vocabulary covers other roles poorly."""
    return compute_skill_shares(silver.where(has_tech_role(roles)), ROLE_KEYS)


def with_aggregated_at(df: DataFrame, now: datetime | None = None) -> DataFrame:
    return df.withColumn("aggregated_at", timestamp_literal(now or utc_now()))


def with_snapshot_metadata(
    df: DataFrame, snapshot_date: date, now: datetime
) -> DataFrame:
    return with_aggregated_at(
        df.withColumn("snapshot_date", date_literal(snapshot_date)), now
    )


def publish_snapshots(
    warehouse: Warehouse,
    snapshots: Mapping[TableSpec, DataFrame],
    snapshot_date: date,
    now: datetime | None = None,
) -> dict[TableSpec, StagedBatch]:
    """Overwrite ``snapshot_date`` in each table; an empty snapshot deletes that date's rows.

    Nothing is published until every table's rows are staged and pass key validation. If the job
    fails between publishing two tables, rerun it to recover.
    """
    now = now or utc_now()
    tables = [warehouse[spec] for spec in snapshots]
    write_tasks = []
    for table, df in zip(tables, snapshots.values(), strict=True):
        table.create()
        table.check_layout()
        write_tasks.append(
            partial(
                write_checked, table, with_snapshot_metadata(df, snapshot_date, now)
            )
        )

    batches = run_concurrently(warehouse.spark, *write_tasks)
    for table, batch in zip(tables, batches, strict=True):
        table.publish(batch, replacing=[snapshot_date])
    return dict(zip(snapshots, batches, strict=True))


def refresh_snapshots(
    warehouse: Warehouse,
    snapshot_date: date,
    roles: Sequence[Role],
    now: datetime | None = None,
) -> dict[TableSpec, StagedBatch]:
    """Publish all four snapshots for ``snapshot_date`` from the same version of silver."""
    silver = warehouse.existing(SILVER).read()
    snapshots = {
        DEMAND_HISTORY: demand(
            silver, warehouse.existing(BRONZE).read([snapshot_date]), snapshot_date
        ),
        SALARY_HISTORY: salaries(silver),
        SKILL_HISTORY: skills_by_category(silver),
        ROLE_SKILL_HISTORY: skills_by_role(silver, roles),
    }
    return publish_snapshots(warehouse, snapshots, snapshot_date, now)

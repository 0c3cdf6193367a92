"""Rebuild historical snapshots in a single run.

Postings are aggregated once by ingest date and accumulated into running totals, so a rebuild costs
as much as one snapshot rather than one per day.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacancymill.functions.base import alias_columns
from vacancymill.functions.filters import has_salary
from vacancymill.functions.measures import percent, salary_midpoint
from vacancymill.functions.skills import clean_skills, explode_skills_with_total
from vacancymill.functions.text import posting_text
from vacancymill.operators.staging import materialize, materialize_with_metrics
from vacancymill.operators.timeline import holds_on, running_totals, totals_as_of_dates
from vacancymill.plans.gold import (
    CATEGORY_KEYS,
    count_arrivals_by_day,
    count_postings_by_segment,
    with_aggregated_at,
)
from vacancymill.plans.silver import with_ingest_day
from vacancymill.schemas import (
    BRONZE,
    DEMAND_HISTORY,
    SALARY_HISTORY,
    SILVER,
    SKILL_HISTORY,
)
from vacancymill.sources.sinks import replace_days
from vacancymill.sources.tables import StagedBatch
from vacancymill.sources.warehouse import Warehouse, repartition_small_input


def build_demand_history(
    postings: DataFrame, arrival_counts: DataFrame, dates: Collection[date]
) -> DataFrame:
    """Build demand snapshots for ``dates`` from postings with an ingest ``day`` column."""
    daily_counts = count_postings_by_segment(postings, [*CATEGORY_KEYS, "day"])
    new_posting_counts = arrival_counts.withColumnsRenamed(
        {"ingest_date": "snapshot_date", "new_postings": "new_postings_today"}
    )
    return (
        totals_as_of_dates(daily_counts, CATEGORY_KEYS, ["total_postings"], dates)
        .join(new_posting_counts, ["snapshot_date", *CATEGORY_KEYS], "left")
        .fillna({"new_postings_today": 0})
    )


def build_salary_history(postings: DataFrame, dates: Collection[date]) -> DataFrame:
    """Build salary snapshots for ``dates`` from postings with an ingest ``day`` column."""
    aggregations = {
        "total_salary_postings": F.count("*"),
        "posting_count_predicted": F.count_if("salary_is_predicted"),
        "midpoint": F.sum(salary_midpoint()),
        "salary_min": F.sum("salary_min"),
        "salary_max": F.sum("salary_max"),
    }
    daily_totals = (
        postings.where(has_salary())
        .groupBy(*CATEGORY_KEYS, "day")
        .agg(*alias_columns(aggregations))
    )
    sum_columns = ("midpoint", "salary_min", "salary_max")
    averages = {
        f"avg_{name}": F.try_divide(name, "total_salary_postings")
        for name in sum_columns
    }
    return (
        totals_as_of_dates(daily_totals, CATEGORY_KEYS, list(aggregations), dates)
        .withColumns(averages)
        .drop(*sum_columns)
    )


def build_skill_share_history(
    postings: DataFrame, snapshot_keys: DataFrame
) -> DataFrame:
    """Build the skill snapshot for each date, country and category in ``snapshot_keys``."""
    daily_counts = materialize(
        postings.select(*CATEGORY_KEYS, "day", explode_skills_with_total("skills"))
        .groupBy(*CATEGORY_KEYS, "day", "skill")
        .count()
    )

    def compute_snapshot_totals(
        counts: DataFrame, keys: list[str], output_column: str
    ) -> DataFrame:
        return (
            running_totals(counts, keys, ["count"])
            .join(snapshot_keys, CATEGORY_KEYS)
            .where(holds_on(F.col("snapshot_date")))
            .select("snapshot_date", *keys, F.col("count").alias(output_column))
        )

    posting_totals = compute_snapshot_totals(
        daily_counts.where("skill IS NULL"), CATEGORY_KEYS, "total_postings"
    )
    return (
        compute_snapshot_totals(
            daily_counts.where("skill IS NOT NULL"),
            [*CATEGORY_KEYS, "skill"],
            "skill_posting_count",
        )
        .join(posting_totals, ["snapshot_date", *CATEGORY_KEYS])
        .withColumn("pct_of_postings", percent("skill_posting_count", "total_postings"))
    )


def _read_postings_with_ingest_day(warehouse: Warehouse) -> DataFrame:
    postings = warehouse.existing(SILVER).read().where("category IS NOT NULL")
    return with_ingest_day(postings, warehouse.existing(BRONZE).read())


def replay_demand(warehouse: Warehouse, now: datetime | None = None) -> StagedBatch:
    """Rebuild and overwrite the demand snapshot for every ingest date in bronze."""
    arrival_counts, metrics = materialize_with_metrics(
        count_arrivals_by_day(warehouse.existing(BRONZE).read()),
        days=F.collect_set("ingest_date"),
    )
    snapshots = build_demand_history(
        _read_postings_with_ingest_day(warehouse), arrival_counts, metrics["days"]
    )
    return replace_days(
        warehouse[DEMAND_HISTORY], with_aggregated_at(snapshots, now), metrics["days"]
    )


def replay_salaries(warehouse: Warehouse, now: datetime | None = None) -> StagedBatch:
    """Rebuild and overwrite the salary snapshot for every ingest date in bronze."""
    bronze = warehouse.existing(BRONZE)
    ingest_dates = bronze.days_of(bronze.read())
    snapshots = build_salary_history(
        _read_postings_with_ingest_day(warehouse), ingest_dates
    )
    return replace_days(
        warehouse[SALARY_HISTORY], with_aggregated_at(snapshots, now), ingest_dates
    )


def restate_skills(
    warehouse: Warehouse, aliases: Mapping[str, str], now: datetime | None = None
) -> StagedBatch:
    """Recompute every published skill snapshot from cleaned skill lists.

    Otherwise, every trend would show a discontinuity on the date the lists were cleaned.
    """
    history = warehouse.existing(SKILL_HISTORY)
    snapshot_keys, metrics = materialize_with_metrics(
        history.read().select("snapshot_date", *CATEGORY_KEYS).distinct(),
        days=F.collect_set("snapshot_date"),
    )
    # Clean skills before the join to avoid shuffling the posting text.
    cleaned_postings = repartition_small_input(
        warehouse.existing(SILVER).read()
    ).select(
        "job_id",
        *CATEGORY_KEYS,
        clean_skills("skills", posting_text(), aliases).alias("skills"),
    )
    snapshots = build_skill_share_history(
        with_ingest_day(cleaned_postings, warehouse.existing(BRONZE).read()),
        snapshot_keys,
    )
    return replace_days(history, with_aggregated_at(snapshots, now), metrics["days"])

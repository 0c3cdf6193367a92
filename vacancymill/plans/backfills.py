"""Backfill jobs that update stored rows after the enrichment logic changes.

Silver backfills process the table in batches of days and commit after each batch. Only days with
changed rows are rewritten, and an interrupted job resumes with the remaining rows. With a live
model, responses are also persisted incrementally within a batch.
"""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from vacancymill.functions.base import alias_columns, utc_now
from vacancymill.functions.filters import awaits_role, awaits_skills, has_skills
from vacancymill.functions.measures import coalesce_zero
from vacancymill.functions.skills import clean_skills
from vacancymill.functions.text import posting_text
from vacancymill.operators.frames import create_empty_df
from vacancymill.operators.staging import (
    new_scratch_path,
    materialize,
    materialize_with_metrics,
    write_with_metrics,
)
from vacancymill.plans.enrichment import (
    SOURCE_MODEL,
    ROLE_TASK,
    SKILLS_TASK,
    Enricher,
    parse_model_responses,
)
from vacancymill.plans.gold import count_arrivals_by_day
from vacancymill.rules import Rules
from vacancymill.schemas import BRONZE, DEMAND_HISTORY, SILVER
from vacancymill.sources.model import EXHAUSTED, OK
from vacancymill.sources.replay import AnyModel
from vacancymill.sources.sinks import update_by_key
from vacancymill.sources.warehouse import Warehouse, repartition_small_input

logger = logging.getLogger(__name__)

ROWS_PER_COMMIT = 500_000_000

OUTCOMES = ("updated", "failed", "deferred")


@dataclass(frozen=True)
class ModelBackfill:
    """A model backfill's row filter and the SQL expressions that set columns from the response."""

    task: str
    selects: Callable[[], Column]
    assignments: tuple[str, ...]

    @property
    def outcome(self) -> str:
        """SQL expression mapping the response status to ``updated``, ``failed`` or ``deferred``."""
        return (
            f"CASE {self.task}_status WHEN '{OK}' THEN 'updated' "
            f"WHEN '{EXHAUSTED}' THEN 'deferred' ELSE 'failed' END AS outcome"
        )

    def apply(
        self, pending_df: DataFrame, responses_df: DataFrame, enricher: Enricher
    ) -> DataFrame:
        """Return the ``outcome`` and new column values for the pending rows sent to the model."""
        parsed_df = parse_model_responses(
            responses_df, [self.task], enricher.rules.roles
        )
        enriched_df = pending_df.join(parsed_df, "job_id")
        if self.task == SKILLS_TASK:
            enriched_df = enricher.grounded(enriched_df)
        return enriched_df.selectExpr(
            "job_id", "transformed_at", self.outcome, *self.assignments
        )


SKILLS_BACKFILL = ModelBackfill(
    SKILLS_TASK,
    awaits_skills,
    ("model_skills AS skills", f"'{SOURCE_MODEL}' AS skills_source"),
)
ROLE_BACKFILL = ModelBackfill(ROLE_TASK, awaits_role, ("model_role AS role_type",))


@dataclass(frozen=True)
class BackfillReport:
    """The ``outcome`` of each selected ``job_id``, with row counts per outcome."""

    outcomes: DataFrame
    updated: int = 0
    failed: int = 0
    deferred: int = 0


@dataclass(frozen=True)
class CleanupReport:
    rows_scanned: int = 0
    rows_changed: int = 0
    mentions_before: int = 0
    mentions_after: int = 0
    mentions_dropped: int = 0


def outcome_counts() -> dict[str, Column]:
    return {outcome: F.count_if(F.col("outcome") == outcome) for outcome in OUTCOMES}


def _batch_days_for_commit(
    daily_counts: Iterable[Row], rows_per_commit: int
) -> Iterator[list[date]]:
    """Batch days oldest first, ending each batch once it has ``rows_per_commit`` stored rows."""
    batch_days, row_count = [], 0
    for row in sorted(daily_counts, key=lambda row: row.day):
        batch_days.append(row.day)
        row_count += row.stored_rows
        if row_count >= rows_per_commit:
            yield batch_days
            batch_days, row_count = [], 0
    if batch_days:
        yield batch_days


def backfill_with_model(
    warehouse: Warehouse,
    backfill: ModelBackfill,
    rules: Rules,
    model: AnyModel | None,
    now: datetime | None = None,
    rows_per_commit: int = ROWS_PER_COMMIT,
) -> BackfillReport:
    """Update the silver rows selected by ``backfill`` with the model's responses.

    There is no keyword fallback: rows without a usable response are left unchanged for a later run.
    """
    spark = warehouse.spark
    outcome_ddl = "job_id string, outcome string"
    if model is None:
        logger.warning(
            "No model is configured, so the %s backfill changes nothing.", backfill.task
        )
        return BackfillReport(create_empty_df(spark, outcome_ddl))

    silver = warehouse.existing(SILVER)
    enricher = Enricher(model, warehouse, rules, now or utc_now())
    original_df = silver.read()
    pending_days = (
        original_df.groupBy(silver.day.alias("day"))
        .agg(
            F.count("*").alias("stored_rows"),
            F.count_if(backfill.selects()).alias("waiting"),
        )
        .where("waiting > 0")
        .collect()
    )
    if not pending_days:
        return BackfillReport(create_empty_df(spark, outcome_ddl))

    totals: Counter[str] = Counter()
    outcomes_dir = new_scratch_path(spark, "outcomes")
    is_updated = F.col("outcome") == "updated"
    for batch_days in _batch_days_for_commit(pending_days, rows_per_commit):
        pending_df = silver.read(batch_days).where(backfill.selects())
        request_batch = enricher.inquire(pending_df, [backfill.task], "transformed_at")
        for chunk_index, responses_df in enumerate(request_batch.outcomes_in_parts()):
            chunk_df = backfill.apply(pending_df, responses_df, enricher)
            path = f"{outcomes_dir}/{batch_days[0]}-{chunk_index}"
            changed_days = F.collect_set(F.when(is_updated, silver.day))
            metrics = write_with_metrics(
                chunk_df, path, changed_days=changed_days, **outcome_counts()
            )
            updates_df = (
                spark.read.schema(chunk_df.schema).parquet(path).where(is_updated)
            )
            updates_df = updates_df.drop("outcome", "transformed_at")
            update_by_key(silver, updates_df, metrics["changed_days"])
            totals.update({outcome: metrics[outcome] for outcome in OUTCOMES})
            logger.info(
                "Backfilling %s up to %s: %s",
                backfill.task,
                batch_days[-1],
                dict(totals),
            )

    responses_df = spark.read.schema(outcome_ddl).parquet(
        outcomes_dir, recursiveFileLookup=True
    )
    if unsent_count := sum(row.waiting for row in pending_days) - totals.total():
        totals["deferred"] += unsent_count
        pending_df = original_df.where(backfill.selects()).select("job_id")
        responses_df = pending_df.join(responses_df, "job_id", "left").fillna(
            {"outcome": "deferred"}
        )
    return BackfillReport(responses_df, **totals)


def recleaned_skills(aliases: Mapping[str, str]) -> Column:
    """Return the cleaned ``skills`` array, leaving null and empty arrays unchanged."""
    cleaned = clean_skills("skills", posting_text(), aliases)
    return F.when(has_skills(), cleaned).otherwise(F.col("skills"))


def cleanup_counts() -> dict[str, Column]:
    """Return an aggregate over ``skills`` and ``cleaned`` for each :class:`CleanupReport` field."""
    mentions_before, mentions_after = (
        coalesce_zero(F.sum(F.array_size(name))) for name in ("skills", "cleaned")
    )
    return {
        "rows_scanned": F.count_if(has_skills()),
        "rows_changed": F.count_if(F.col("cleaned") != F.col("skills")),
        "mentions_before": mentions_before,
        "mentions_after": mentions_after,
        "mentions_dropped": mentions_before - mentions_after,
    }


def reclean_stored_skills(
    warehouse: Warehouse,
    aliases: Mapping[str, str],
    rows_per_commit: int = ROWS_PER_COMMIT,
) -> CleanupReport:
    """Clean every stored skill list against its posting text, without calling the model.

    Each list is cleaned once, and only days with changed rows are rewritten.
    """
    silver = warehouse.existing(SILVER)
    count_exprs = cleanup_counts()
    skills_df = materialize(
        repartition_small_input(silver.read()).select(
            "job_id",
            silver.day.alias("day"),
            "skills",
            recleaned_skills(aliases).alias("cleaned"),
        )
    )
    daily_counts = (
        skills_df.groupBy("day")
        .agg(F.count("*").alias("stored_rows"), *alias_columns(count_exprs))
        .collect()
    )
    for batch_days in _batch_days_for_commit(
        (row for row in daily_counts if row.rows_changed), rows_per_commit
    ):
        changed_df = skills_df.where(
            f"cleaned != skills AND day BETWEEN '{batch_days[0]}' AND '{batch_days[-1]}'"
        )
        update_by_key(
            silver, changed_df.selectExpr("job_id", "cleaned AS skills"), batch_days
        )
    return CleanupReport(
        **{name: sum(row[name] for row in daily_counts) for name in count_exprs}
    )


def backfill_new_posting_counts(warehouse: Warehouse) -> int:
    """Backfill ``new_postings_today`` in demand history from bronze; return the updated row count.

    Snapshots with no new postings for their day and segment keep their value, even if it is null.
    """
    history = warehouse.existing(DEMAND_HISTORY)
    history.add_missing_columns()
    key_columns = list(DEMAND_HISTORY.key)
    updates_df, metrics = materialize_with_metrics(
        count_arrivals_by_day(warehouse.existing(BRONZE).read())
        .withColumnRenamed("ingest_date", "snapshot_date")
        .join(history.read(), key_columns)
        .where("new_postings IS DISTINCT FROM new_postings_today")
        .selectExpr(*key_columns, "new_postings AS new_postings_today"),
        days=F.collect_set("snapshot_date"),
    )
    update_by_key(history, updates_df, metrics["days"])
    return metrics["row_count"]

"""Loads new bronze postings into silver, applying type conversion and enrichment."""

from __future__ import annotations

import logging
from collections.abc import Collection, Sequence
from dataclasses import dataclass, field
from datetime import date, datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from vacancymill.functions.base import alias_columns, timestamp_literal, utc_now
from vacancymill.functions.fields import (
    classify_work_type,
    parse_created_date,
    parse_predicted_flag,
)
from vacancymill.operators.frames import anti_join_large_table
from vacancymill.operators.staging import (
    run_concurrently,
    materialize,
    materialize_with_metrics,
)
from vacancymill.plans.enrichment import (
    FAILURE_CAUSES,
    SOURCE_MODEL,
    Enricher,
    failed_requests,
    tag_with_keywords,
)
from vacancymill.rules import Rules
from vacancymill.schemas import BRONZE, MODEL_FAILURES, SILVER
from vacancymill.sources.replay import AnyModel
from vacancymill.sources.tables import AppendEntry, StagedBatch, Table
from vacancymill.sources.warehouse import Warehouse, repartition_small_input

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class TransformResult:
    """The batch appended to silver and its model metrics. ``failures`` holds counts by cause."""

    appended: StagedBatch
    with_model_skills: int = 0
    failures: dict[str, int] = field(default_factory=dict)

    @property
    def rows(self) -> DataFrame:
        return self.appended.rows

    @property
    def row_count(self) -> int:
        return self.appended.row_count

    def summary(self) -> dict:
        return {
            "transformed": self.row_count,
            "with_model_skills": self.with_model_skills,
            "on_keywords": self.row_count - self.with_model_skills,
            "model_failures": self.failures,
        }


def find_unprocessed_postings(bronze_df: DataFrame, silver_df: DataFrame) -> DataFrame:
    """Return the bronze rows that are not in silver. Only ``job_id`` is read from silver."""
    return anti_join_large_table(bronze_df, silver_df, bronze_df.select("job_id"))


def _pending(
    bronze: Table, silver: Table, new_appends: Sequence[AppendEntry]
) -> tuple[DataFrame, list[date]]:
    """Return the unprocessed bronze postings in ``new_appends`` and their ingest dates.

    The lookup uses only ids, so text columns are read only for dates with pending postings.
    """
    days = [append.days for append in new_appends]
    recent_df = bronze.read(None if None in days else frozenset().union(*days))
    pending_ids_df, metrics = materialize_with_metrics(
        find_unprocessed_postings(
            recent_df.select("job_id", "ingested_at"), silver.read()
        ),
        days=F.collect_set(bronze.day),
    )
    days = metrics["days"]
    return (
        repartition_small_input(bronze.read(days), "job_id").join(
            pending_ids_df, "job_id", "left_semi"
        ),
        days,
    )


def with_typed_fields(postings_df: DataFrame) -> DataFrame:
    """Parse the raw bronze string columns and add the work type."""
    return postings_df.withColumns(
        {
            "salary_is_predicted": parse_predicted_flag(),
            "created": parse_created_date(),
            "work_type": classify_work_type(),
        }
    )


def transform_new_postings(
    warehouse: Warehouse,
    rules: Rules,
    model: AnyModel | None = None,
    now: datetime | None = None,
) -> TransformResult:
    """Append all unprocessed bronze postings to silver, with ``transformed_at`` set to ``now``.

    No posting is skipped. Enrichment falls back to keywords when no model is configured, when a
    request fails, and from the first posting of an ingest date that exhausts the quota onward.
    Every failed request is written to ``model_failures``.
    """
    now = now or utc_now()
    bronze = warehouse.existing(BRONZE)
    silver = warehouse[SILVER]
    silver.create()
    appends = bronze.appends()
    pending_df, days = _pending(
        bronze, silver, appends[silver.progress_of(BRONZE.name) :]
    )
    if not days:
        logger.info("No posting is new.")
        return TransformResult(silver.empty_batch())

    if model is None:
        logger.warning(
            "No model is configured, so skills come from the keyword fallback."
        )
        tagged_df = tag_with_keywords(pending_df, rules.terms)
        result = TransformResult(*_write_postings(silver, tagged_df, now))
    else:
        enricher, pending_df = Enricher(model, warehouse, rules, now), materialize(
            pending_df
        )
        runs_df = enricher.daily_runs(pending_df)
        write_result, failures = run_concurrently(
            warehouse.spark,
            lambda: _write_postings(
                silver, enricher.enrich_from(pending_df, runs_df), now
            ),
            lambda: _log_failures(warehouse[MODEL_FAILURES], runs_df, days),
        )
        result = TransformResult(*write_result, failures)

    silver.publish(result.appended, progress={BRONZE.name: len(appends)})
    logger.log(
        logging.WARNING if result.failures else logging.INFO,
        "Enriched: %s",
        result.summary(),
    )
    return result


def _write_postings(
    silver: Table, enriched_df: DataFrame, now: datetime
) -> tuple[StagedBatch, int]:
    output_df = with_typed_fields(enriched_df).withColumn(
        "transformed_at", timestamp_literal(now)
    )
    observation = Observation()
    observed_df = output_df.observe(
        observation, F.expr(f"count_if(skills_source = '{SOURCE_MODEL}') AS n")
    )
    return silver.write(observed_df), observation.get["n"]


def _log_failures(
    table: Table, runs_df: DataFrame, days: Collection[date]
) -> dict[str, int]:
    """Write failed requests, replacing any left by an interrupted run for the same postings."""
    observation = Observation()
    counts_by_cause = {
        cause: F.count_if(F.col("cause") == cause) for cause in FAILURE_CAUSES
    }
    batches = [
        table.write(
            failed_requests(runs_df).observe(
                observation, *alias_columns(counts_by_cause)
            )
        )
    ]
    if may_have_rows := table.may_hold(days):
        batches.append(
            table.write(table.read(days).join(runs_df, "job_id", "left_anti"))
        )
    table.publish(*batches, replacing=days if may_have_rows else ())
    return {cause: count for cause, count in observation.get.items() if count}


def with_ingest_day(silver_df: DataFrame, bronze_df: DataFrame) -> DataFrame:
    """Add the bronze ingest date to silver rows as ``day``, dropping rows with no bronze match."""
    return silver_df.join(
        bronze_df.selectExpr("job_id", "to_date(ingested_at) AS day"), "job_id"
    )

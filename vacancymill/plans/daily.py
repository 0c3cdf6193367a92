"""Daily pipeline: load raw search pages into bronze and silver, then publish the gold snapshots."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime

from vacancymill.functions.base import utc_now
from vacancymill.operators.staging import get_checkpoint_dir
from vacancymill.plans.bronze import ingest_pages
from vacancymill.plans.gold import refresh_snapshots
from vacancymill.plans.migrate import CORE_TABLES
from vacancymill.plans.silver import transform_new_postings
from vacancymill.rules import Rules
from vacancymill.sources import files
from vacancymill.sources.pages import read_pages
from vacancymill.sources.replay import AnyModel
from vacancymill.sources.warehouse import Warehouse, repartition_small_input


@dataclass(frozen=True)
class DailyReport:
    ingested: int
    rejected: int
    transformed: int
    with_model_skills: int
    on_keywords: int
    model_failures: dict[str, int]
    published: dict[str, int]


def validate_settings(
    warehouse: Warehouse, pages_path: str, run_date: date, model: AnyModel | None
) -> None:
    """Validate arguments, paths and table layouts so the run fails before its first write."""
    if not isinstance(run_date, date) or isinstance(run_date, datetime):
        raise TypeError(f"the run date must be a date, not {run_date!r}")
    if model is not None and not isinstance(model, AnyModel):
        raise TypeError(
            f"the model must be a Model, a Replay or None, not {type(model).__name__}"
        )
    if not files.exists(warehouse.spark, pages_path):
        raise FileNotFoundError(pages_path)
    get_checkpoint_dir(warehouse.spark)
    for spec in CORE_TABLES:
        warehouse[spec].check_layout()


def run_daily(
    warehouse: Warehouse,
    pages_path: str,
    run_date: date,
    rules: Rules,
    model: AnyModel | None = None,
    now: datetime | None = None,
    strict: bool = False,
) -> DailyReport:
    """Ingest ``pages_path``, enrich new postings and publish the snapshots for ``run_date``.

    Stages exchange data only through stored tables, and each determines its own pending work.
    If a stage fails, downstream stages do not run; rerunning completes the remaining work.
    """
    validate_settings(warehouse, pages_path, run_date, model)
    now = now or utc_now()
    ingest_result = ingest_pages(
        warehouse,
        repartition_small_input(read_pages(warehouse.spark, pages_path)),
        strict,
    )
    transform_result = transform_new_postings(warehouse, rules, model, now)
    published_batches = refresh_snapshots(warehouse, run_date, rules.roles, now)
    return DailyReport(
        ingested=ingest_result.appended.row_count,
        rejected=ingest_result.rejected.row_count,
        **transform_result.summary(),
        published={
            spec.name: batch.row_count for spec, batch in published_batches.items()
        },
    )

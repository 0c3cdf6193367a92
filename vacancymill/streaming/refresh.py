"""Incrementally updates the bronze and silver tables from a directory of search pages."""

from __future__ import annotations

from vacancymill.plans.bronze import ingest_pages
from vacancymill.plans.silver import transform_new_postings
from vacancymill.rules import Rules
from vacancymill.schemas import SEARCH_PAGES
from vacancymill.sources.model import Model
from vacancymill.sources.warehouse import Warehouse
from vacancymill.streaming.runner import FileStreamSource, MicroBatch, run_available_now


def refresh_postings(
    warehouse: Warehouse,
    source: FileStreamSource,
    rules: Rules,
    model: Model | None = None,
) -> None:
    """Ingest and enrich the search page files added since the last run.

    IDs never expire, so postings are deduplicated against the tables rather than streaming state.
    This also makes batch replays idempotent.
    """

    def process_batch(batch: MicroBatch) -> None:
        ingest_pages(warehouse, batch.rows)
        transform_new_postings(warehouse, rules, model)

    run_available_now(
        warehouse, "postings", source.read(warehouse.spark, SEARCH_PAGES), process_batch
    )

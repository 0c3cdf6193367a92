"""Ingest postings into the bronze table, keeping the first received version of each."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacancymill.functions.base import timestamp_literal
from vacancymill.operators.keys import enforce_schema, find_key_violations
from vacancymill.operators.staging import run_concurrently, materialize
from vacancymill.schemas import ARRIVALS, BRONZE, REJECTED_ARRIVALS, REJECTED_POSTINGS
from vacancymill.sources.pages import (
    DELIVERY_ORDER,
    parse_pages,
    get_rejected_postings,
    get_valid_postings,
)
from vacancymill.sources.sinks import insert_if_absent
from vacancymill.sources.tables import StagedBatch
from vacancymill.sources.warehouse import Warehouse

# Sort order that determines the earliest record when deduplicating the flat feed.
ARRIVAL_ORDER = ("ingested_at", "arrival_seq")


class InvalidPageError(ValueError):
    """Raised in strict mode when a page cannot be parsed or contains an invalid posting."""


@dataclass(frozen=True)
class LoadResult:
    """The batches a load appended to the bronze and quarantine tables."""

    appended: StagedBatch
    rejected: StagedBatch


def ingest_pages(
    warehouse: Warehouse, pages_df: DataFrame, strict: bool = False
) -> LoadResult:
    """Append the earliest record of each new posting in ``pages_df``; quarantine invalid records.

    With ``strict``, only the pages before the first invalid one are loaded, and then
    :class:`InvalidPageError` is raised.
    """
    parsed_df = materialize(parse_pages(pages_df))
    valid_df, rejected_df = get_valid_postings(parsed_df), get_rejected_postings(
        parsed_df
    )

    first_error = (
        rejected_df.orderBy("fetched_at", "fetch_id", "position").first()
        if strict
        else None
    )
    if first_error:
        cutoff = timestamp_literal(first_error.fetched_at)
        ingested_at = F.col("ingested_at")
        is_before_error = (ingested_at < cutoff) | (ingested_at == cutoff) & (
            F.col("fetch_id") < first_error.fetch_id
        )
        valid_df = valid_df.where(is_before_error)
        rejected_df = rejected_df.where(F.col("fetch_id") == first_error.fetch_id)

    appended, rejected = run_concurrently(
        warehouse.spark,
        lambda: _insert_new_postings(warehouse, valid_df, DELIVERY_ORDER),
        lambda: insert_if_absent(warehouse[REJECTED_POSTINGS], rejected_df),
    )
    if first_error:
        raise InvalidPageError(
            f"page {first_error.fetch_id}, position {first_error.position}: {first_error.reason}"
        )
    return LoadResult(appended, rejected)


def ingest_feed(warehouse: Warehouse, arrivals_df: DataFrame) -> LoadResult:
    """Append the earliest record of each new posting in a flat feed; quarantine rows with no ID."""
    arrivals_df = enforce_schema(arrivals_df, ARRIVALS)
    appended, rejected = run_concurrently(
        warehouse.spark,
        lambda: _insert_new_postings(
            warehouse, arrivals_df.where("job_id IS NOT NULL"), ARRIVAL_ORDER
        ),
        lambda: insert_if_absent(
            warehouse[REJECTED_ARRIVALS], arrivals_df.where("job_id IS NULL")
        ),
    )
    return LoadResult(appended, rejected)


def validate_load(batch_df: DataFrame, bronze_df: DataFrame) -> DataFrame:
    """Return key violations that block appending ``batch_df``. Schema mismatches raise eagerly."""
    return find_key_violations(enforce_schema(batch_df, BRONZE), BRONZE.key, bronze_df)


def _insert_new_postings(
    warehouse: Warehouse, postings_df: DataFrame, order_by: tuple[str, ...]
) -> StagedBatch:
    bronze = warehouse[BRONZE]
    bronze.create()
    return insert_if_absent(bronze, postings_df, order_by)

"""Query wrappers that run the streaming jobs against a warehouse or an export.

Each query streams the input files into a temporary warehouse and returns the output table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vacancymill.schemas import ARRIVALS, BRONZE, MODEL_CALLS, SILVER, TableSpec
from vacancymill.sources.rule_lists import load_terms
from vacancymill.sources.warehouse import Warehouse, get_export_path
from vacancymill.streaming import aggregates, new_postings, reply_join, spells
from vacancymill.streaming.runner import FileStreamSource


def _open_file_source(
    spark: SparkSession, folder: str, spec: TableSpec
) -> FileStreamSource:
    table = Warehouse(spark, folder)[spec]
    return (
        FileStreamSource.following(table)
        if table.exists
        else FileStreamSource(get_export_path(folder, spec))
    )


def stream_new_postings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count new unique postings per day from a feed with duplicate and late deliveries."""
    warehouse = Warehouse.scratch(spark)
    new_postings.track_new_postings(
        warehouse, _open_file_source(spark, sf_dir, ARRIVALS)
    )
    return warehouse[new_postings.NEW_POSTING_COUNTS].read()


def stream_listing_spells(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each posting's continuous listing spells, showing when it was delisted and relisted."""
    warehouse = Warehouse.scratch(spark)
    spells.track_listing_spells(warehouse, _open_file_source(spark, sf_dir, ARRIVALS))
    return warehouse[spells.LISTING_SPELLS].read()


def stream_salary_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return cumulative salary aggregates, computed incrementally from the silver table."""
    warehouse = Warehouse.scratch(spark)
    aggregates.track_salaries(warehouse, _open_file_source(spark, sf_dir, SILVER))
    return warehouse[aggregates.RUNNING_SALARIES].read()


def stream_weekly_skill_demand(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tag incoming bronze postings and return each skill's weekly percentage of postings."""
    warehouse = Warehouse.scratch(spark)
    terms = load_terms(spark, sf_dir)
    aggregates.track_weekly_skills(
        warehouse, _open_file_source(spark, sf_dir, BRONZE), terms
    )
    return warehouse[aggregates.WEEKLY_SKILL_DEMAND].read()


def stream_rate_limit_windows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the model's rate-limit and token usage metrics over one-hour sliding windows."""
    warehouse = Warehouse.scratch(spark)
    aggregates.track_rate_limits(
        warehouse, _open_file_source(spark, sf_dir, MODEL_CALLS)
    )
    return warehouse[aggregates.RATE_LIMIT_WINDOWS].read()


def stream_reply_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join model replies to newly ingested postings and compute the enrichment latency."""
    warehouse = Warehouse.scratch(spark)
    bronze_source = _open_file_source(spark, sf_dir, BRONZE)
    calls_source = _open_file_source(spark, sf_dir, MODEL_CALLS)
    reply_join.track_reply_delays(warehouse, bronze_source, calls_source)
    return warehouse[reply_join.REPLY_DELAYS].read()

"""Expose the batch jobs as queries over a directory of Parquet tables.

Each function runs a job in an isolated warehouse seeded from those tables and returns the result.
The input directory is never modified. Its ``search_pages`` and ``model_calls`` tables are replayed
in place of the search service and the model, so a run needs no network access or quota.
"""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vacancymill.functions import keywords
from vacancymill.functions.base import alias_columns, utc_now
from vacancymill.functions.replies import (
    normalize_role_reply,
    parse_skill_reply,
    has_reply,
)
from vacancymill.functions.text import posting_text
from vacancymill.operators.frames import union_all
from vacancymill.operators.staging import (
    new_scratch_path,
    run_concurrently,
    materialize,
)
from vacancymill.plans import backfills, bronze, fetch, gold, history, silver, versions
from vacancymill.plans.daily import run_daily
from vacancymill.plans.enrichment import (
    ROLE_TASK,
    SKILLS_TASK,
    Enricher,
    parse_model_responses,
)
from vacancymill.plans.reprocess import reprocess
from vacancymill.rules import DEFAULT_ROLES, Rules
from vacancymill.schemas import (
    ARRIVALS,
    BRONZE,
    DEMAND_HISTORY,
    GOLD,
    MODEL_CALLS,
    MODEL_FAILURES,
    REJECTED_POSTINGS,
    ROLE_SKILL_HISTORY,
    SALARY_HISTORY,
    SEARCH_PAGES,
    SILVER,
    SKILL_HISTORY,
    TableSpec,
)
from vacancymill.sources import sinks
from vacancymill.sources.pages import (
    parse_pages,
    get_rejected_postings,
    get_valid_postings,
)
from vacancymill.sources.rule_lists import (
    load_aliases,
    load_roles,
    load_rules,
    load_terms,
)
from vacancymill.sources.search import create_replay_fetcher
from vacancymill.sources.warehouse import (
    Warehouse,
    get_export_path,
    open_table,
    read_table,
    repartition_small_input,
)

# Fetching and ingestion


def source_search_grid(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay the search grid for every recorded date and report failed or missing requests."""
    recorded_pages = read_table(spark, sf_dir, SEARCH_PAGES)
    fetch_dates = recorded_pages.select(
        F.to_date("fetched_at").alias("fetch_date")
    ).distinct()
    requests = materialize(fetch.SearchGrid().requests(fetch_dates))
    landed_pages = fetch.land_pages(
        requests,
        create_replay_fetcher(recorded_pages),
        new_scratch_path(spark, "landing"),
    )
    return fetch.build_fetch_report(requests, landed_pages)


def flatten_postings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flatten parseable search pages into one row per valid posting."""
    pages = read_table(spark, sf_dir, SEARCH_PAGES).dropDuplicates(["fetch_id"])
    return get_valid_postings(parse_pages(repartition_small_input(pages)))


def check_required_fields(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine invalid pages and postings, and return them with their rejection reasons."""
    rejected = get_rejected_postings(
        parse_pages(repartition_small_input(read_table(spark, sf_dir, SEARCH_PAGES)))
    )
    quarantined = sinks.insert_if_absent(
        Warehouse.scratch(spark)[REJECTED_POSTINGS], rejected
    )
    return quarantined.rows.select("fetch_id", "position", "reason", "missing")


def bronze_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest the search pages and return the postings appended to bronze."""
    pages = repartition_small_input(read_table(spark, sf_dir, SEARCH_PAGES))
    return bronze.ingest_pages(Warehouse.scratch(spark, sf_dir), pages).appended.rows


def insert_if_absent(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest the flat feed and return the postings appended to bronze."""
    arrivals = read_table(spark, sf_dir, ARRIVALS)
    return bronze.ingest_feed(Warehouse.scratch(spark, sf_dir), arrivals).appended.rows


def key_violations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return feed IDs that are null, duplicated or already in bronze."""
    return bronze.validate_load(
        read_table(spark, sf_dir, ARRIVALS), read_table(spark, sf_dir, BRONZE)
    )


def posting_versions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store and return the version history of each posting in the feed."""
    arrivals = read_table(spark, sf_dir, ARRIVALS)
    return versions.rebuild_versions(Warehouse.scratch(spark), arrivals).rows


# Type casting and keyword enrichment. Feed records are deduplicated last, once the rows are narrow.


def type_posting_fields(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cast each feed record's predicted-salary flag to boolean and its creation time to date."""
    typed_postings = silver.with_typed_fields(read_table(spark, sf_dir, ARRIVALS))
    return typed_postings.select(
        "arrival_seq", "salary_is_predicted", "created"
    ).distinct()


def tag_skills(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the vocabulary terms mentioned in each feed record."""
    skills = keywords.tag_skills(posting_text(), load_terms(spark, sf_dir)).alias(
        "skills"
    )
    return (
        repartition_small_input(read_table(spark, sf_dir, ARRIVALS))
        .select("arrival_seq", skills)
        .distinct()
    )


# Model enrichment


def parse_skill_replies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse each recorded skills response into a list of names, or null if it has no list."""
    calls = read_table(spark, sf_dir, MODEL_CALLS).where(
        f"task = '{SKILLS_TASK}' AND http_status = 200"
    )
    return calls.select(
        "call_id", "job_id", parse_skill_reply().alias("skills")
    ).distinct()


def normalize_role_replies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Normalize each recorded role response to a role label, or null if the call failed."""
    role = F.when(has_reply(), normalize_role_reply("reply", load_roles(spark, sf_dir)))
    calls = read_table(spark, sf_dir, MODEL_CALLS).where(F.col("task") == ROLE_TASK)
    return calls.select("call_id", "job_id", role.alias("role_type")).distinct()


def silver_transform_no_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the bronze-to-silver job with keyword matching only and return the appended rows."""
    warehouse = Warehouse.scratch(spark, sf_dir)
    rules = Rules(load_terms(spark, sf_dir))
    return silver.transform_new_postings(warehouse, rules).rows.drop("transformed_at")


# Snapshots. The snapshot date is the latest ingest date in bronze.


def get_snapshot_date(spark: SparkSession, sf_dir: str) -> date:
    return open_table(spark, sf_dir, BRONZE).last_day() or utc_now().date()


def read_latest_arrivals(spark: SparkSession, sf_dir: str) -> tuple[DataFrame, date]:
    """Read only the snapshot date's bronze partition and return it with that date."""
    snapshot_date = get_snapshot_date(spark, sf_dir)
    return open_table(spark, sf_dir, BRONZE).read([snapshot_date]), snapshot_date


def _publish_and_read(
    sf_dir: str, spec: TableSpec, snapshot: DataFrame, snapshot_date: date
) -> DataFrame:
    warehouse = Warehouse.scratch(snapshot.sparkSession, sf_dir)
    gold.publish_snapshots(warehouse, {spec: snapshot}, snapshot_date)
    return warehouse[spec].read([snapshot_date]).drop("aggregated_at")


def gold_role_demand(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish and return total and new posting counts per category and country."""
    arrivals, snapshot_date = read_latest_arrivals(spark, sf_dir)
    snapshot = gold.demand(read_table(spark, sf_dir, SILVER), arrivals, snapshot_date)
    return _publish_and_read(sf_dir, DEMAND_HISTORY, snapshot, snapshot_date)


def gold_salary_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish and return the average advertised salary per category and country."""
    snapshot = gold.salaries(read_table(spark, sf_dir, SILVER))
    return _publish_and_read(
        sf_dir, SALARY_HISTORY, snapshot, get_snapshot_date(spark, sf_dir)
    )


def gold_skill_frequency(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish and return each skill's mentions and share per country and category."""
    snapshot = gold.skills_by_category(read_table(spark, sf_dir, SILVER))
    return _publish_and_read(
        sf_dir, SKILL_HISTORY, snapshot, get_snapshot_date(spark, sf_dir)
    )


def gold_role_type_skill_frequency(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish and return each skill's mentions and share per country and tech role."""
    snapshot = gold.skills_by_role(
        read_table(spark, sf_dir, SILVER), load_roles(spark, sf_dir)
    )
    return _publish_and_read(
        sf_dir, ROLE_SKILL_HISTORY, snapshot, get_snapshot_date(spark, sf_dir)
    )


def gold_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish all four snapshots and return row and posting counts per table and snapshot date."""
    warehouse = Warehouse.scratch(spark, sf_dir)
    gold.refresh_snapshots(
        warehouse, get_snapshot_date(spark, sf_dir), load_roles(spark, sf_dir)
    )
    count_columns = {
        DEMAND_HISTORY: "total_postings",
        SALARY_HISTORY: "total_salary_postings",
        SKILL_HISTORY: "skill_posting_count",
        ROLE_SKILL_HISTORY: "skill_posting_count",
    }
    posting_counts = union_all(
        warehouse[spec]
        .read()
        .selectExpr(
            f"'{spec.name}' AS table_name", "snapshot_date", f"{column} AS postings"
        )
        for spec, column in count_columns.items()
    )
    return posting_counts.groupBy("table_name", "snapshot_date").agg(
        F.count("*").alias("row_count"), F.sum("postings").alias("posting_sum")
    )


def count_ingest_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count bronze postings per ingest date, category and country."""
    return gold.count_arrivals_by_day(read_table(spark, sf_dir, BRONZE))


def replay_demand_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild, store and return the demand snapshot for every past ingest date."""
    return history.replay_demand(Warehouse.scratch(spark, sf_dir)).rows.drop(
        "aggregated_at"
    )


def replay_salary_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild, store and return the salary snapshot for every past ingest date."""
    return history.replay_salaries(Warehouse.scratch(spark, sf_dir)).rows.drop(
        "aggregated_at"
    )


def restate_skill_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recompute, store and return every published skill snapshot from cleaned skill lists."""
    restated_batch = history.restate_skills(
        Warehouse.scratch(spark, sf_dir), load_aliases(spark, sf_dir)
    )
    return restated_batch.rows.drop("aggregated_at")


# Backfills


def backfill_clean_skills(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean the silver skill lists in place and return them with a ``changed`` flag."""
    warehouse = Warehouse.scratch(spark, sf_dir)
    original_skills = warehouse[SILVER].read().selectExpr("job_id", "skills AS before")
    backfills.reclean_stored_skills(warehouse, load_aliases(spark, sf_dir))
    comparison = warehouse[SILVER].read().join(original_skills, "job_id")
    return comparison.selectExpr(
        "job_id", "skills", "skills_source", "skills IS DISTINCT FROM before AS changed"
    )


def reprocess_silver(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reprocess silver from bronze and return each row with its comparison ``outcome``."""
    warehouse = Warehouse.scratch(spark, sf_dir)
    report = reprocess(warehouse, load_rules(spark, sf_dir))
    return (
        warehouse[SILVER].read().drop("transformed_at").join(report.outcomes, "job_id")
    )


def backfill_new_postings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill daily new posting counts from bronze and return the demand snapshots."""
    warehouse = Warehouse.scratch(spark, sf_dir)
    backfills.backfill_new_posting_counts(warehouse)
    return warehouse[DEMAND_HISTORY].read()


def cleanup_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize a dry run of cleaning the stored skill lists. Nothing is written."""
    cleaned_skills = backfills.recleaned_skills(load_aliases(spark, sf_dir))
    postings = repartition_small_input(read_table(spark, sf_dir, SILVER))
    return postings.withColumn("cleaned", cleaned_skills).agg(
        *alias_columns(backfills.cleanup_counts())
    )

"""Individual batch job steps, exposed as queries over a directory of tables.

Use these to inspect each step's intermediate output when debugging a published metric.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vacancymill.functions import fields, filters, measures, skills, text
from vacancymill.functions.base import utc_now
from vacancymill.operators.frames import union_all
from vacancymill.operators.keys import find_key_violations
from vacancymill.plans import gold, silver
from vacancymill.plans.bronze import ingest_feed
from vacancymill.plans.enrichment import ROLE_TASK
from vacancymill.plans.gold import CATEGORY_KEYS, ROLE_KEYS
from vacancymill.plans.migrate import CORE_TABLES, migrate
from vacancymill.plans.queries import (
    read_latest_arrivals,
    replaying_enricher,
    get_snapshot_date,
)
from vacancymill.schemas import (
    ARRIVALS,
    BRONZE,
    SALARY_HISTORY,
    SEARCH_PAGES,
    SILVER,
    SKILL_HISTORY,
)
from vacancymill.sources.pages import parse_page_results
from vacancymill.sources.rule_lists import load_aliases, load_roles
from vacancymill.sources.sinks import update_by_key
from vacancymill.sources.warehouse import Warehouse, read_table, repartition_small_input

# Sources and sinks


def source_json_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per result in each parseable search page, with its unvalidated job id."""
    pages_df = repartition_small_input(read_table(spark, sf_dir, SEARCH_PAGES))
    elements_df = pages_df.select(
        "fetch_id", F.posexplode(parse_page_results()).alias("position", "element")
    )
    job_id = F.try_variant_get("element", "$.id", "string").alias("job_id")
    return elements_df.select("fetch_id", "position", job_id).distinct()


def source_table_scan(
    spark: SparkSession,
    sf_dir: str,
    *,
    table: str = SKILL_HISTORY.name,
    columns: str | None = None,
) -> DataFrame:
    """Read the current rows of a table, defaulting to the skill snapshots.

    ``columns`` is a comma-separated list and defaults to all columns except ``aggregated_at``.
    """
    specs = {spec.name: spec for spec in CORE_TABLES}
    if table not in specs:
        raise ValueError(f"the tables are: {', '.join(specs)}")
    df = read_table(spark, sf_dir, specs[table])
    return (
        df.select(columns.replace(",", " ").split())
        if columns
        else df.drop("aggregated_at")
    )


def sink_insert_if_absent(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the flat feed into a scratch copy of bronze and return the full table."""
    warehouse = Warehouse.scratch(spark, sf_dir)
    ingest_feed(warehouse, read_table(spark, sf_dir, ARRIVALS))
    return warehouse[BRONZE].read()


def sink_replace_snapshot(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all salary snapshots after overwriting the latest date."""
    warehouse = Warehouse.scratch(spark, sf_dir)
    aggregates = {SALARY_HISTORY: gold.salaries(read_table(spark, sf_dir, SILVER))}
    gold.publish_snapshots(warehouse, aggregates, get_snapshot_date(spark, sf_dir))
    return warehouse[SALARY_HISTORY].read().drop("aggregated_at")


def sink_update_by_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return silver work types after updating those that are stale under the current rules."""
    table = Warehouse.scratch(spark, sf_dir)[SILVER]
    stale_df = (
        table.read()
        .withColumn("decided", fields.classify_work_type())
        .where("decided IS DISTINCT FROM work_type")
    )
    update_by_key(table, stale_df.selectExpr("job_id", "decided AS work_type"))
    return table.read().select("job_id", "title", "work_type")


def check_table_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Create the six core tables from ``sf_dir`` and count null and duplicate keys in each."""
    warehouse = Warehouse.scratch(spark, sf_dir)
    migrate(warehouse)
    return union_all(
        find_key_violations(warehouse[spec].read(), spec.key).selectExpr(
            f"'{spec.name}' AS table_name",
            "count_if(null_key) AS null_keys",
            "count_if(repeated_key) AS repeated_keys",
        )
        for spec in CORE_TABLES
    )


# Filters


def filter_ingest_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the bronze postings from the latest ingest date."""
    return read_latest_arrivals(spark, sf_dir)[0]


def filter_complete_salary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the postings included in salary metrics."""
    with_salary_df = read_table(spark, sf_dir, SILVER).where(filters.has_salary())
    return with_salary_df.select(
        "job_id", "salary_min", "salary_max", "salary_is_predicted"
    )


def filter_skill_roles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the postings included in per-role skill metrics."""
    tech_postings_df = read_table(spark, sf_dir, SILVER).where(
        filters.has_tech_role(load_roles(spark, sf_dir))
    )
    return tech_postings_df.select("job_id", *ROLE_KEYS, "skills")


def filter_pending(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the postings pending a model backfill, with a flag for each backfill type."""
    return (
        read_table(spark, sf_dir, SILVER)
        .select(
            "job_id",
            filters.awaits_skills().alias("awaits_skills"),
            filters.awaits_role().alias("awaits_role"),
        )
        .where("awaits_skills OR awaits_role")
    )


def filter_has_skills(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the postings that have a skill list to clean."""
    return (
        read_table(spark, sf_dir, SILVER)
        .where(filters.has_skills())
        .select("job_id", "skills")
    )


def anti_join_unprocessed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the bronze postings that are not in silver."""
    return silver.find_unprocessed_postings(
        read_table(spark, sf_dir, BRONZE), read_table(spark, sf_dir, SILVER)
    )


# Type conversion and enrichment


def posting_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the text used to extract skills from each bronze posting."""
    return read_table(spark, sf_dir, BRONZE).select(
        "job_id", text.posting_text().alias("text")
    )


def parse_predicted_flag(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each distinct raw predicted-salary flag in bronze with its parsed value and count."""
    grouped = read_table(spark, sf_dir, BRONZE).groupBy(
        F.col("salary_is_predicted").alias("raw")
    )
    counts_df = grouped.agg(F.count("*").alias("postings"))
    return counts_df.withColumn("parsed", fields.parse_predicted_flag("raw"))


def parse_created_date(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each bronze posting's raw creation timestamp and parsed date."""
    parsed = fields.parse_created_date().alias("parsed")
    return read_table(spark, sf_dir, BRONZE).select(
        "job_id", F.col("created").alias("raw"), parsed
    )


def dedupe_skills(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate each stored skill list case-insensitively, keeping the first occurrence."""
    return read_table(spark, sf_dir, SILVER).select(
        "job_id", skills.dedupe_skills().alias("skills")
    )


def clean_skills(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each stored skill list after cleaning it against the posting text."""
    cleaned = skills.clean_skills(
        "skills", text.posting_text(), load_aliases(spark, sf_dir)
    )
    return repartition_small_input(read_table(spark, sf_dir, SILVER)).select(
        "job_id", cleaned.alias("skills")
    )


def model_classify_role(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the model-assigned role for each bronze posting; null unless the call succeeded."""
    responses_df = replaying_enricher(spark, sf_dir).ask(
        repartition_small_input(read_table(spark, sf_dir, BRONZE), "job_id"),
        [ROLE_TASK],
        "ingested_at",
    )
    return responses_df.selectExpr(
        "job_id", "role_status AS status", "model_role AS role_type"
    )


def enrich_with_fallback(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the skills and role each bronze posting would get if enriched from scratch."""
    postings_df = repartition_small_input(read_table(spark, sf_dir, BRONZE), "job_id")
    enriched_df = replaying_enricher(spark, sf_dir).enrich(postings_df)
    return enriched_df.select("job_id", "skills", "skills_source", "role_type")


# Aggregations


def count_new_postings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count new postings on the latest ingest date by category and country."""
    return gold.count_arrivals_on_day(*read_latest_arrivals(spark, sf_dir))


def count_by_category(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count silver postings by country and category."""
    return gold.count_postings_by_segment(
        read_table(spark, sf_dir, SILVER), CATEGORY_KEYS
    )


def count_by_role(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count silver postings by country and tech role."""
    return gold.count_postings_by_segment(filter_skill_roles(spark, sf_dir), ROLE_KEYS)


def count_skills_by_category(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count mentions of each skill by country and category."""
    return gold.count_skill_mentions(read_table(spark, sf_dir, SILVER), CATEGORY_KEYS)


def count_skills_by_role(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count mentions of each skill by country and tech role."""
    return gold.count_skill_mentions(filter_skill_roles(spark, sf_dir), ROLE_KEYS)


def salary_midpoint(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each posting's salary midpoint."""
    return read_table(spark, sf_dir, SILVER).select(
        "job_id", measures.salary_midpoint().alias("midpoint")
    )


def salary_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute salary statistics by category and country, without snapshot dates or publishing."""
    return gold.salaries(read_table(spark, sf_dir, SILVER))


def join_new_postings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each segment's posting total with its new posting count for the latest date."""
    return gold.demand(
        read_table(spark, sf_dir, SILVER), *read_latest_arrivals(spark, sf_dir)
    )


def join_denominator(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return skill mention counts by country and tech role, with the role's posting total."""
    shares_df = gold.skills_by_role(
        read_table(spark, sf_dir, SILVER), load_roles(spark, sf_dir)
    )
    return shares_df.drop("pct_of_postings")


def pct_of_postings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each skill's share of all postings in a country."""
    return gold.compute_skill_shares(read_table(spark, sf_dir, SILVER), ["country"])


def stamp_lineage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Add snapshot metadata to the segment totals, using the latest ingest time as the run time."""
    now = (
        read_table(spark, sf_dir, BRONZE).agg(F.max("ingested_at")).first()[0]
        or utc_now()
    )
    return gold.with_snapshot_metadata(
        count_by_category(spark, sf_dir), now.date(), now
    )

"""Report queries that run against a warehouse or export directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from vacancymill.functions.filters import in_segment
from vacancymill.operators.frames import first_per_key, top_n_per_key
from vacancymill.operators.staging import materialize
from vacancymill.plans.bronze import ARRIVAL_ORDER
from vacancymill.plans.enrichment import tag_with_keywords
from vacancymill.plans.gold import CATEGORY_KEYS, ROLE_KEYS, skills_by_category
from vacancymill.plans.silver import with_ingest_day
from vacancymill.reports import (
    dashboard,
    employers,
    estimates,
    health,
    market,
    salaries,
    skill_network,
    skill_trends,
    vocabulary,
)
from vacancymill.rules import FOCUS_ROLE
from vacancymill.schemas import (
    ARRIVALS,
    BRONZE,
    DEMAND_HISTORY,
    GOLD,
    MODEL_CALLS,
    ROLE_SKILL_HISTORY,
    SALARY_HISTORY,
    SILVER,
    SKILL_HISTORY,
)
from vacancymill.sources.model import Quota
from vacancymill.sources.rule_lists import load_aliases, load_rules, load_terms
from vacancymill.sources.warehouse import read_table, repartition_small_input


def _read_silver_with_ingest_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    return with_ingest_day(
        read_table(spark, sf_dir, SILVER), read_table(spark, sf_dir, BRONZE)
    )


# Dashboard


def top_skills_in_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 15 skills per country and category, computed from the raw feed.

    Runs the pipeline end to end in one query, without the model or intermediate tables:
    deduplicate to each posting's first arrival, tag by keyword, and rank by share of postings.
    """
    arrivals = read_table(spark, sf_dir, ARRIVALS).where("job_id IS NOT NULL")
    postings = repartition_small_input(
        first_per_key(arrivals, ["job_id"], ARRIVAL_ORDER)
    )
    tagged = tag_with_keywords(postings, load_terms(spark, sf_dir))
    skill_shares = skills_by_category(
        materialize(tagged.select(*CATEGORY_KEYS, "skills"))
    )
    order_by = [F.desc("pct_of_postings"), "skill"]
    return top_n_per_key(
        skill_shares, CATEGORY_KEYS, order_by, dashboard.DEFAULT_TOP_N, "skill_rank"
    )


def dashboard_filter_options(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the country, category and role filter options, with their defaults."""
    return dashboard.get_filter_options(
        read_table(spark, sf_dir, DEMAND_HISTORY),
        read_table(spark, sf_dir, ROLE_SKILL_HISTORY),
    )


def dashboard_trend_series(
    spark: SparkSession,
    sf_dir: str,
    *,
    country: str | None = None,
    category: str | None = None,
) -> DataFrame:
    """Return time series of daily new postings and mean salary, optionally filtered by segment."""
    segment_filter = in_segment(country=country, category=category)
    return dashboard.trend_series(
        read_table(spark, sf_dir, DEMAND_HISTORY).where(segment_filter),
        read_table(spark, sf_dir, SALARY_HISTORY).where(segment_filter),
    )


def top_skills_by_category(
    spark: SparkSession,
    sf_dir: str,
    *,
    country: str | None = None,
    category: str | None = None,
) -> DataFrame:
    """Return the top 15 skills in the latest snapshot of each selected country and category."""
    segment_filter = in_segment(country=country, category=category)
    return dashboard.top_skills(
        read_table(spark, sf_dir, SKILL_HISTORY).where(segment_filter), CATEGORY_KEYS
    )


def top_skills_by_role(
    spark: SparkSession,
    sf_dir: str,
    *,
    country: str | None = None,
    role_type: str | None = None,
) -> DataFrame:
    """Return the top 15 skills in the latest snapshot of each selected country and role."""
    segment_filter = in_segment(country=country, role_type=role_type)
    return dashboard.top_skills(
        read_table(spark, sf_dir, ROLE_SKILL_HISTORY).where(segment_filter), ROLE_KEYS
    )


def sample_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the sample size of each top-skills list, with warnings for small role samples."""
    return dashboard.sample_quality(
        read_table(spark, sf_dir, SKILL_HISTORY),
        read_table(spark, sf_dir, ROLE_SKILL_HISTORY),
    )


def skill_rank_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return skills that enter, leave or change rank in each top 15 between snapshots."""
    return dashboard.rank_changes(read_table(spark, sf_dir, SKILL_HISTORY))


# Individual charts and their inputs


def distinct_dimensions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the distinct values of each filter dimension."""
    return dashboard.get_filter_values(
        read_table(spark, sf_dir, DEMAND_HISTORY),
        read_table(spark, sf_dir, ROLE_SKILL_HISTORY),
    )


def filter_segment(
    spark: SparkSession,
    sf_dir: str,
    *,
    country: str | None = None,
    role_type: str = FOCUS_ROLE,
) -> DataFrame:
    """Return all skill snapshots for one role, defaulting to the dashboard's initial role."""
    segment_filter = in_segment(country=country, role_type=role_type)
    return read_table(spark, sf_dir, ROLE_SKILL_HISTORY).where(segment_filter)


def latest_snapshot(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all skills in the latest snapshot of each country and category."""
    return dashboard.latest_snapshot(
        read_table(spark, sf_dir, SKILL_HISTORY), CATEGORY_KEYS
    )


def series_new_postings(
    spark: SparkSession,
    sf_dir: str,
    *,
    country: str | None = None,
    category: str | None = None,
) -> DataFrame:
    """Return daily new posting counts, sorted for plotting one line per segment."""
    history = read_table(spark, sf_dir, DEMAND_HISTORY).where(
        in_segment(country=country, category=category)
    )
    return dashboard.select_time_series(history, "new_postings_today")


def series_salary_midpoint(
    spark: SparkSession,
    sf_dir: str,
    *,
    country: str | None = None,
    category: str | None = None,
) -> DataFrame:
    """Return the daily mean salary midpoint, sorted for plotting one line per segment."""
    history = read_table(spark, sf_dir, SALARY_HISTORY).where(
        in_segment(country=country, category=category)
    )
    return dashboard.select_time_series(history, "avg_midpoint")


# Skill trends


def skill_growth(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute month-over-month growth in each skill's share of postings."""
    return skill_trends.skill_growth(_read_silver_with_ingest_day(spark, sf_dir))


def skill_crossover(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure monthly demand for core data engineering skills in other roles and industries."""
    core_skills = skill_trends.core_skills(read_table(spark, sf_dir, SILVER))
    return skill_trends.compute_skill_crossover(
        _read_silver_with_ingest_day(spark, sf_dir), core_skills
    )


def emerging_skills(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find model-extracted skills that are missing from the keyword vocabulary."""
    return skill_trends.find_emerging_skills(
        _read_silver_with_ingest_day(spark, sf_dir), load_rules(spark, sf_dir)
    )


def truncation_by_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the monthly description truncation rate, which skill trends assume is stable."""
    return skill_trends.compute_monthly_truncation_rate(
        read_table(spark, sf_dir, SILVER)
    )


# Vocabulary


def canonicalize_skills(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each stored skill spelling to its canonical name."""
    return vocabulary.summarize_skill_spellings(
        read_table(spark, sf_dir, SILVER), load_aliases(spark, sf_dir)
    )


def alias_spellings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List each aliased skill's spellings and count postings that use only a variant."""
    return vocabulary.summarize_alias_usage(
        repartition_small_input(read_table(spark, sf_dir, BRONZE)),
        load_aliases(spark, sf_dir),
    )


def ground_skills(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count how often each stored skill is absent from its posting's text."""
    return vocabulary.count_ungrounded_skills(
        repartition_small_input(read_table(spark, sf_dir, SILVER)),
        load_aliases(spark, sf_dir),
    )


def tagger_model_agreement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which terms the keyword fallback overcounts or undercounts compared with the model."""
    return vocabulary.tagger_model_agreement(
        repartition_small_input(read_table(spark, sf_dir, SILVER)),
        load_rules(spark, sf_dir),
    )


def tag_open_vocabulary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tag every bronze posting using all model-confirmed skills as the vocabulary."""
    return vocabulary.tag_with_confirmed_skills(
        repartition_small_input(read_table(spark, sf_dir, BRONZE)),
        repartition_small_input(read_table(spark, sf_dir, SILVER)),
    )


# Skill co-occurrence


def skill_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return co-occurring skill pairs with their lift."""
    return skill_network.skill_pairs(read_table(spark, sf_dir, SILVER))


def skill_centrality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each skill's PageRank in the co-occurrence graph."""
    return skill_network.compute_skill_centrality(read_table(spark, sf_dir, SILVER))


def skill_families(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster skills transitively linked by strong co-occurrence into technology stacks."""
    return skill_network.cluster_skills(read_table(spark, sf_dir, SILVER))


def frequent_skill_sets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find skill combinations that appear in at least one in 200 postings."""
    return skill_network.find_frequent_skill_sets(read_table(spark, sf_dir, SILVER))


# Salaries


def salary_index_by_country(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Index salary trends to a common base month so that countries can be compared."""
    return salaries.salary_index(_read_silver_with_ingest_day(spark, sf_dir))


def role_demand_and_salary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute posting counts and exact salary quartiles for each role."""
    return salaries.role_demand_and_salary(read_table(spark, sf_dir, SILVER))


def skill_salary_premium(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the mean salary of postings listing each skill with the mean for their role."""
    return salaries.skill_salary_premium(read_table(spark, sf_dir, SILVER))


def predicted_vs_reported_salary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the source's predicted salaries with employer-reported salaries."""
    return salaries.compare_predicted_and_reported_salaries(
        read_table(spark, sf_dir, SILVER)
    )


def salary_vs_published(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each posting's salary with the latest market mean published before ingestion."""
    return salaries.salary_vs_published(
        read_table(spark, sf_dir, BRONZE), read_table(spark, sf_dir, SALARY_HISTORY)
    )


def salary_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find salary outliers that distort the published means."""
    return salaries.find_salary_outliers(read_table(spark, sf_dir, SILVER))


# Market


def posting_volume_spikes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return daily posting volume smoothed over a week, with spikes flagged."""
    return market.volume_spikes(read_table(spark, sf_dir, BRONZE))


def work_type_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the monthly share and salary of remote, hybrid and on-site postings."""
    return market.work_type_mix(read_table(spark, sf_dir, SILVER))


def location_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Roll up posting counts and salaries by place, region and country."""
    return market.location_rollup(read_table(spark, sf_dir, SILVER))


def ingest_lag(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure the lag between posting creation and first ingestion."""
    return market.ingest_lag(_read_silver_with_ingest_day(spark, sf_dir))


# Employers


def top_employers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 15 employers by posting count in each segment."""
    return employers.top_employers(read_table(spark, sf_dir, BRONZE))


def repost_chains(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find reposts of an earlier vacancy under a new ID."""
    return employers.repost_chains(read_table(spark, sf_dir, BRONZE))


def employer_listing_activity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute listing duration and concurrent open postings per employer."""
    return employers.listing_activity(read_table(spark, sf_dir, ARRIVALS))


def approx_similar_employers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find each employer's five approximate nearest neighbors by skill demand."""
    return employers.similar_employers(read_table(spark, sf_dir, SILVER))


# Pipeline health


def layer_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile silver with bronze, reporting pending postings, orphans and field mismatches."""
    return health.layer_reconciliation(
        read_table(spark, sf_dir, BRONZE), read_table(spark, sf_dir, SILVER)
    )


def snapshot_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The runs of days on which a segment's snapshot was never published."""
    return health.snapshot_gaps(
        {spec.name: read_table(spark, sf_dir, spec) for spec in GOLD}
    )


def enrichment_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize enrichment sources and postings pending backfill per processing day."""
    return health.enrichment_coverage(read_table(spark, sf_dir, SILVER))


def model_quota_usage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare daily model usage with the default quota."""
    return health.quota_usage(read_table(spark, sf_dir, MODEL_CALLS), Quota())


# Estimates


def approx_salary_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute approximate salary quantiles for each skill and country."""
    return estimates.salary_quantiles(read_table(spark, sf_dir, SILVER))


def approx_employers_per_skill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the number of distinct employers per skill."""
    return estimates.employers_per_skill(read_table(spark, sf_dir, SILVER))


def approx_active_postings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate active posting counts over trailing 7-day and 28-day windows for each day."""
    return estimates.active_postings(read_table(spark, sf_dir, ARRIVALS))


def approx_frequent_skills(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each country's frequent skills with approximate counts."""
    return estimates.frequent_skills(read_table(spark, sf_dir, SILVER))

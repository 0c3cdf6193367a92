"""Salary reports. Salaries are in local currency and are never aggregated across countries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vacancymill.functions.filters import has_salary
from vacancymill.functions.measures import percent, salary_midpoint
from vacancymill.functions.skills import distinct_skills
from vacancymill.operators.frames import join_null_safe
from vacancymill.operators.quantiles import exact_quantiles
from vacancymill.operators.staging import materialize
from vacancymill.operators.timeline import asof_join
from vacancymill.plans.gold import CATEGORY_KEYS, ROLE_KEYS
from vacancymill.reports.dashboard import SMALL_SAMPLE_THRESHOLD

# Salaries above or below the median by more than this factor are likely hourly rates or typos.
OUTLIER_FACTOR = 4


def filter_postings_with_salary(postings: DataFrame) -> DataFrame:
    """Filter to postings with both salary bounds and add a ``midpoint`` column."""
    return postings.where(has_salary()).withColumn("midpoint", salary_midpoint())


def salary_index(silver_with_day: DataFrame) -> DataFrame:
    """Index monthly mean salary to 100 at each category's first month common to all countries."""
    category_window = Window.partitionBy("category")
    is_common_month = F.count("*").over(
        Window.partitionBy("category", "month")
    ) == F.array_size(F.collect_set("country").over(category_window))
    midpoint_if_base_month = F.expr("if(month = base_month, avg_midpoint, NULL)")
    base_midpoint = F.max(midpoint_if_base_month).over(
        Window.partitionBy("category", "country")
    )
    return (
        filter_postings_with_salary(silver_with_day.where("category IS NOT NULL"))
        .groupBy("category", "country", F.trunc("day", "month").alias("month"))
        .agg(F.count("*").alias("postings"), F.avg("midpoint").alias("avg_midpoint"))
        .withColumn("common_month", F.when(is_common_month, F.col("month")))
        .withColumn("base_month", F.min("common_month").over(category_window))
        .withColumn("salary_index", F.try_divide("avg_midpoint", base_midpoint) * 100)
        .drop("common_month")
    )


def role_demand_and_salary(silver: DataFrame) -> DataFrame:
    """Compute demand and exact salary quartiles per role, including unclassified postings."""
    country_total = F.sum("postings").over(Window.partitionBy("country"))
    demand = (
        silver.groupBy(ROLE_KEYS)
        .agg(
            F.count("*").alias("postings"),
            F.count(salary_midpoint()).alias("salary_postings"),
            F.avg(salary_midpoint()).alias("avg_midpoint"),
        )
        .select(
            *ROLE_KEYS,
            "postings",
            percent("postings", country_total).alias("pct_of_country"),
            "salary_postings",
            "avg_midpoint",
        )
    )
    quartiles = exact_quantiles(
        filter_postings_with_salary(silver),
        ROLE_KEYS,
        "midpoint",
        {"p25": 0.25, "p50": 0.5, "p75": 0.75},
    )
    return join_null_safe(demand, quartiles, ROLE_KEYS, "left")


def skill_salary_premium(silver: DataFrame) -> DataFrame:
    """Compare the mean salary per skill with the overall mean for the same role and country."""
    salary_postings = filter_postings_with_salary(silver.where("role_type IS NOT NULL"))
    role_averages = salary_postings.groupBy(ROLE_KEYS).agg(
        F.avg("midpoint").alias("role_avg_midpoint")
    )
    return (
        salary_postings.withColumn("skill", F.explode(distinct_skills()))
        .groupBy(*ROLE_KEYS, "skill")
        .agg(F.count("*").alias("postings"), F.avg("midpoint").alias("avg_midpoint"))
        .join(role_averages, ROLE_KEYS)
        .withColumn("pay_ratio", F.try_divide("avg_midpoint", "role_avg_midpoint"))
        .withColumn("small_sample", F.col("postings") < SMALL_SAMPLE_THRESHOLD)
    )


def compare_predicted_and_reported_salaries(silver: DataFrame) -> DataFrame:
    """Compare counts and means of source-predicted and employer-reported salaries per segment."""
    return (
        filter_postings_with_salary(silver)
        .groupBy(CATEGORY_KEYS)
        .agg(
            F.expr("count_if(salary_is_predicted) AS predicted"),
            F.expr("count_if(NOT salary_is_predicted) AS reported"),
            F.expr("count_if(salary_is_predicted IS NULL) AS unflagged"),
            percent(F.count_if("salary_is_predicted"), F.count("*")).alias(
                "predicted_pct"
            ),
            F.expr(
                "avg(midpoint) FILTER (WHERE salary_is_predicted) AS predicted_midpoint"
            ),
            F.expr(
                "avg(midpoint) FILTER (WHERE NOT salary_is_predicted) AS reported_midpoint"
            ),
        )
        .withColumn(
            "midpoint_ratio", F.try_divide("predicted_midpoint", "reported_midpoint")
        )
    )


def salary_vs_published(bronze: DataFrame, salary_history: DataFrame) -> DataFrame:
    """Compare each posting's salary with the last segment mean published before its ingest day."""
    market_averages = salary_history.selectExpr(
        *CATEGORY_KEYS, "snapshot_date", "avg_midpoint AS market_midpoint"
    )
    joined = asof_join(
        filter_postings_with_salary(bronze),
        F.to_date("ingested_at"),
        market_averages,
        CATEGORY_KEYS,
    )
    return joined.select(
        "job_id",
        "midpoint",
        "snapshot_date",
        "market_midpoint",
        F.try_divide("midpoint", "market_midpoint").alias("pay_ratio"),
    )


def find_salary_outliers(silver: DataFrame) -> DataFrame:
    """Find salary outliers that distort the published means and label each with a reason."""
    salary_postings = filter_postings_with_salary(silver)
    medians = materialize(
        exact_quantiles(
            salary_postings, CATEGORY_KEYS, "midpoint", {"segment_median": 0.5}
        )
    )
    reason = f"""CASE WHEN salary_min <= 0 OR salary_max <= 0 THEN 'not_positive'
                      WHEN salary_min > salary_max THEN 'inverted'
                      WHEN midpoint < segment_median / {OUTLIER_FACTOR} THEN 'too_low'
                      WHEN midpoint > segment_median * {OUTLIER_FACTOR} THEN 'too_high' END"""
    return (
        join_null_safe(salary_postings, medians, CATEGORY_KEYS)
        .selectExpr("job_id", f"{reason} AS reason", "midpoint", "segment_median")
        .where("reason IS NOT NULL")
    )

"""Job market reports on posting volume, work type, location and ingestion lag."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vacancymill.functions.base import date_literal
from vacancymill.functions.measures import percent, salary_midpoint
from vacancymill.operators.staging import materialize_with_metrics
from vacancymill.plans.gold import CATEGORY_KEYS, count_arrivals_by_day

BASELINE_DAYS = 28
SPIKE_FACTOR = 2


def volume_spikes(bronze_df: DataFrame) -> DataFrame:
    """Return daily arrivals with a 7-day moving average, flagging days above twice the baseline."""
    daily_counts_df, date_bounds = materialize_with_metrics(
        count_arrivals_by_day(bronze_df),
        first=F.min("ingest_date"),
        last=F.max("ingest_date"),
    )
    date_spine = F.sequence(
        date_literal(date_bounds["first"]), date_literal(date_bounds["last"])
    )
    zero_fill_df = (
        daily_counts_df.select(CATEGORY_KEYS)
        .distinct()
        .select(
            "*",
            F.explode(date_spine).alias("ingest_date"),
            F.lit(0).alias("new_postings"),
        )
    )

    date_window = Window.partitionBy(CATEGORY_KEYS).orderBy("ingest_date")
    avg_postings = F.avg("new_postings")
    has_baseline = F.row_number().over(date_window) > BASELINE_DAYS
    return (
        daily_counts_df.unionByName(zero_fill_df)
        .groupBy(*CATEGORY_KEYS, "ingest_date")
        .agg(F.sum("new_postings").alias("new_postings"))
        .withColumn("avg_7d", avg_postings.over(date_window.rowsBetween(-6, 0)))
        .withColumn(
            "baseline",
            F.when(
                has_baseline,
                avg_postings.over(date_window.rowsBetween(-BASELINE_DAYS, -1)),
            ),
        )
        .selectExpr(
            "*",
            f"(baseline > 0 AND new_postings > {SPIKE_FACTOR} * baseline) IS TRUE AS is_spike",
        )
    )


def work_type_mix(silver_df: DataFrame) -> DataFrame:
    """Compute monthly share and mean salary of remote, hybrid, on-site and unspecified postings."""
    monthly_total = F.sum(F.count("*")).over(
        Window.partitionBy("month", *CATEGORY_KEYS)
    )
    return (
        silver_df.withColumn("month", F.trunc("created", "month"))
        .groupBy("month", *CATEGORY_KEYS, "work_type")
        .agg(
            F.count("*").alias("postings"),
            percent(F.count("*"), monthly_total).alias("pct_of_postings"),
            F.avg(salary_midpoint()).alias("avg_midpoint"),
        )
    )


def _extract_location_part(group_index: int) -> Column:
    """Extract the text before (1) or after (2) the last comma; null if blank or without a comma."""
    return F.nullif(
        F.trim(F.regexp_extract("location", r"(?s)\A(.*),(.*)", group_index)), F.lit("")
    )


def location_rollup(silver_df: DataFrame) -> DataFrame:
    """Compute posting counts and mean salary by place, with region and country subtotals.

    Postings are pre-aggregated by location, so parsing and the rollup run only on aggregated rows.
    """
    locations_df = silver_df.groupBy("country", "location").agg(
        F.count("*").alias("postings"),
        F.expr("count_if(work_type = 'remote') AS remote_postings"),
        F.sum(salary_midpoint()).alias("pay"),
        F.count(salary_midpoint()).alias("paid"),
    )
    levels = ["country", "region", "place"]
    level = F.expr(
        "CASE grouping_id() WHEN 0 THEN 'place' WHEN 1 THEN 'region' ELSE 'country' END"
    )
    return (
        locations_df.withColumns(
            {"place": _extract_location_part(1), "region": _extract_location_part(2)}
        )
        .groupingSets([levels, levels[:2], levels[:1]], *levels)
        .agg(
            level.alias("level"),
            F.sum("postings").alias("postings"),
            F.sum("remote_postings").alias("remote_postings"),
            F.try_divide(F.sum("pay"), F.sum("paid")).alias("avg_midpoint"),
        )
        .select("level", *levels, "postings", "remote_postings", "avg_midpoint")
    )


def ingest_lag(postings_df: DataFrame) -> DataFrame:
    """Bucket postings by their age at first ingestion (``day``), when they are counted as new."""
    lag_band = F.expr("""CASE WHEN lag IS NULL THEN 'unknown' WHEN lag < 0 THEN 'future'
                WHEN lag = 0 THEN 'same_day' WHEN lag <= 7 THEN 'week'
                WHEN lag <= 30 THEN 'month' ELSE 'older' END""")
    return (
        postings_df.withColumn("lag", F.date_diff("day", "created"))
        .groupBy(*CATEGORY_KEYS, lag_band.alias("lag_band"))
        .agg(
            F.count("*").alias("postings"),
            F.avg("lag").alias("avg_lag_days"),
            F.max("lag").alias("max_lag_days"),
        )
    )

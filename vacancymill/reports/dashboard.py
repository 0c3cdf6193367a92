"""Queries over the published snapshots for dashboard filters and charts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vacancymill.functions.fields import date_label
from vacancymill.operators.frames import top_n_per_key, union_all
from vacancymill.operators.ordered import OrderedGroups, group_sum, row_number
from vacancymill.plans.gold import CATEGORY_KEYS, ROLE_KEYS
from vacancymill.rules import FOCUS_ROLE

DEFAULT_TOP_N = 15

# A role's top skills are flagged when its posting count or highest share is below these thresholds.
SMALL_SAMPLE_THRESHOLD = 10
LOW_SHARE_PCT = 5


def get_filter_values(demand_df: DataFrame, role_skills_df: DataFrame) -> DataFrame:
    """Return the distinct (``dimension``, ``option_value``) pairs for the dashboard filters."""
    unpivot_cols = ("dimension", "option_value")
    segments_df = demand_df.unpivot([], ["country", "category"], *unpivot_cols)
    return segments_df.union(
        role_skills_df.unpivot([], ["role_type"], *unpivot_cols)
    ).distinct()


def get_filter_options(demand_df: DataFrame, role_skills_df: DataFrame) -> DataFrame:
    """Return each filter's sorted values, defaulting to the focus role or else the first value."""
    is_focus_role = (F.col("dimension") == "role_type") & (
        F.col("option_value") == FOCUS_ROLE
    )
    options = OrderedGroups.of(
        get_filter_values(demand_df, role_skills_df), ["dimension"], ["option_value"]
    )
    numbered = options.with_measures(
        position=row_number(), focused=group_sum(is_focus_role.cast("int"))
    )
    return numbered.rows.select(
        "dimension",
        "option_value",
        F.col("position").cast("int"),
        (is_focus_role | F.expr("position = 1 AND focused = 0")).alias("is_default"),
    )


def select_time_series(history_df: DataFrame, measure: str) -> DataFrame:
    """Select one measure from a snapshot table, ordered by segment and date."""
    key_cols = [*CATEGORY_KEYS, "snapshot_date"]
    return history_df.select(*key_cols, measure).orderBy(key_cols)


def trend_series(demand_df: DataFrame, salaries_df: DataFrame) -> DataFrame:
    """Return new postings and mean salary midpoint by date, without filling date gaps or nulls."""
    join_keys = [*CATEGORY_KEYS, "snapshot_date"]
    date_window = Window.partitionBy(CATEGORY_KEYS).orderBy("snapshot_date")
    return demand_df.join(salaries_df, join_keys, "full").select(
        *join_keys,
        date_label("snapshot_date").alias("date_label"),
        F.row_number().over(date_window).alias("point_no"),
        "new_postings_today",
        "avg_midpoint",
    )


def latest_snapshot(history_df: DataFrame, segment_keys: Sequence[str]) -> DataFrame:
    """Return the rows for each segment's latest snapshot date, which can vary by segment."""
    latest_dates_df = history_df.groupBy(*segment_keys).agg(
        F.max("snapshot_date").alias("snapshot_date")
    )
    return history_df.join(
        latest_dates_df, ["snapshot_date", *segment_keys], "left_semi"
    ).select(history_df.columns)


def top_skills(
    history_df: DataFrame, segment_keys: Sequence[str], top_n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the top skills by share in each segment's latest snapshot, breaking ties by name.

    Sorting by date first finds the latest date and its top skills in one scan, and only ``top_n``
    rows per segment are shuffled from each input partition.
    """
    order_by = [F.desc("snapshot_date"), F.desc("pct_of_postings"), "skill"]
    return (
        top_n_per_key(history_df, segment_keys, order_by, top_n, "skill_rank")
        .withColumn(
            "newest", F.max("snapshot_date").over(Window.partitionBy(*segment_keys))
        )
        .where("snapshot_date = newest")
        .select(
            *segment_keys,
            "skill",
            "skill_rank",
            "snapshot_date",
            "skill_posting_count",
            "total_postings",
            "pct_of_postings",
        )
    )


def sample_quality(skills_df: DataFrame, role_skills_df: DataFrame) -> DataFrame:
    """Return each top-N list's sample size, flagging roles with a small sample or low share."""
    breakdowns = [
        ("category", skills_df, CATEGORY_KEYS),
        ("role", role_skills_df, ROLE_KEYS),
    ]
    top_skills_df = union_all(
        top_skills(history_df, segment_keys)
        .withColumnRenamed(segment_keys[-1], "segment")
        .withColumn("lens", F.lit(dimension))
        for dimension, history_df, segment_keys in breakdowns
    )
    return (
        top_skills_df.groupBy("lens", "country", "segment", "snapshot_date")
        .agg(
            F.max("total_postings").alias("sample_size"),
            F.max("pct_of_postings").alias("best_pct"),
        )
        .selectExpr(
            "*",
            f"if(lens = 'role', sample_size < {SMALL_SAMPLE_THRESHOLD}, NULL) AS small_sample",
            f"if(lens = 'role', best_pct < {LOW_SHARE_PCT}, NULL) AS low_share",
        )
    )


def rank_changes(history_df: DataFrame, top_n: int = DEFAULT_TOP_N) -> DataFrame:
    """Return the skills that entered, left or stayed in the top N between consecutive snapshots."""
    snapshot_keys = [*CATEGORY_KEYS, "snapshot_date"]
    shares_df = history_df.selectExpr(
        *snapshot_keys, "skill", "-pct_of_postings AS highest_first"
    )
    snapshot_groups = OrderedGroups.of(
        shares_df, snapshot_keys, ["highest_first", "skill"]
    )
    ranked = snapshot_groups.with_measures(place=row_number())

    date_window = Window.partitionBy(CATEGORY_KEYS).orderBy("snapshot_date")
    date_pairs_df = (
        history_df.select(snapshot_keys)
        .distinct()
        .withColumn("previous_date", F.lag("snapshot_date").over(date_window))
        .where("previous_date IS NOT NULL")
        .withColumn("ranked_on", F.explode(F.array("snapshot_date", "previous_date")))
    )
    is_top_n, was_top_n = (
        f"coalesce({rank_col} <= {top_n}, false)"
        for rank_col in ("skill_rank", "previous_rank")
    )
    return (
        ranked.rows.withColumnRenamed("snapshot_date", "ranked_on")
        .join(date_pairs_df, [*CATEGORY_KEYS, "ranked_on"])
        .groupBy(*snapshot_keys, "skill", "previous_date")
        .agg(
            F.expr("max(place) FILTER (WHERE ranked_on = snapshot_date) AS skill_rank"),
            F.expr(
                "max(place) FILTER (WHERE ranked_on = previous_date) AS previous_rank"
            ),
        )
        .where(f"{is_top_n} OR {was_top_n}")
        .withColumn(
            "movement",
            F.expr(f"if({was_top_n}, if({is_top_n}, 'stayed', 'left'), 'entered')"),
        )
    )

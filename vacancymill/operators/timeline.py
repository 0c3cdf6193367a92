"""Operators for daily time series.

Inputs have at most one row per key and day, so the number of days bounds every window partition.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vacancymill.functions.base import collection_literal


def running_totals(
    daily_df: DataFrame, keys: Sequence[str], value_columns: Sequence[str]
) -> DataFrame:
    """Replace ``value_columns`` with their cumulative sums per key, ordered by ``day``.

    Each total is valid until ``next_day`` (exclusive), which is null on the key's last row.
    """
    day_window = Window.partitionBy(*keys).orderBy("day")
    cumulative_window = day_window.rowsBetween(Window.unboundedPreceding, 0)
    totals = {column: F.sum(column).over(cumulative_window) for column in value_columns}
    return daily_df.withColumns({**totals, "next_day": F.lead("day").over(day_window)})


def holds_on(moment: Column) -> Column:
    """Return whether a :func:`running_totals` row is in effect on the date ``moment``."""
    return (F.col("day") <= moment) & (
        F.isnull("next_day") | (moment < F.col("next_day"))
    )


def totals_as_of_dates(
    daily_df: DataFrame,
    keys: Sequence[str],
    value_columns: Sequence[str],
    dates: Collection[date],
) -> DataFrame:
    """Return each key's totals as of each ``snapshot_date`` in ``dates``, from its first day on."""
    snapshot_dates = collection_literal(
        [day.isoformat() for day in sorted(dates)], "array<date>"
    )
    return (
        running_totals(daily_df, keys, value_columns)
        .withColumn("snapshot_date", F.explode(F.filter(snapshot_dates, holds_on)))
        .drop("day", "next_day")
    )


def asof_join(
    df: DataFrame, as_of_date: Column, snapshots_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Left-join each row to its key's latest snapshot dated strictly before ``as_of_date``.

    Each snapshot is exploded to one row per day of its validity range. This turns the as-of join
    into an equi-join, so the rows of ``df`` are neither sorted nor duplicated.
    """
    max_join_date = snapshots_df.agg(F.date_add(F.max("snapshot_date"), 1)).scalar()
    next_snapshot_date = F.lead("snapshot_date").over(
        Window.partitionBy(*join_keys).orderBy("snapshot_date")
    )
    daily_snapshots_df = (
        snapshots_df.withColumn("_until", F.coalesce(next_snapshot_date, max_join_date))
        .withColumn(
            "_day", F.explode(F.sequence(F.date_add("snapshot_date", 1), "_until"))
        )
        .drop("_until")
    )
    dated_df = df.withColumn("_day", F.least(as_of_date, max_join_date))
    return dated_df.join(daily_snapshots_df, [*join_keys, "_day"], "left").drop("_day")

"""Exact quantiles computed without collecting a group's values in a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacancymill.operators.ordered import OrderedGroups, group_sum, running_sum


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Return one row per group with a non-null ``value_col``, and one column per named quantile.

    The quantile ``p`` of ``n`` sorted values is interpolated linearly at position ``p * (n - 1)``.
    Spark's ``percentile`` gives the same results but holds a group's distinct values in memory.
    """
    value_counts_df = df.where(F.isnotnull(value_col)).groupBy(*keys, value_col).count()
    ranked_groups = OrderedGroups.of(value_counts_df, keys, [value_col]).with_measures(
        up_to_here=running_sum("count"), size=group_sum("count")
    )

    def value_at(index: Column) -> Column:
        return F.min(F.when(F.col("up_to_here") > index, F.col(value_col)))

    def interpolate_quantile(probability: float) -> Column:
        position = (F.col("size") - 1) * float(probability)
        low = value_at(F.floor(position))
        high = value_at(F.ceil(position))
        weight = F.max(position - F.floor(position))
        return F.when(low == high, low).otherwise(low * (1 - weight) + high * weight)

    return ranked_groups.rows.groupBy(*keys).agg(
        *(
            interpolate_quantile(probability).alias(name)
            for name, probability in probabilities.items()
        )
    )

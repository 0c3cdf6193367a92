"""Join, union and row selection helpers with no built-in Spark equivalent."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vacancymill.functions.base import ColumnOrName, collection_literal


def create_literal_df(spark: SparkSession, records: list[dict], ddl: str) -> DataFrame:
    """Create a small DataFrame from literal records without starting a Python worker."""
    rows = F.inline(collection_literal(records, f"array<struct<{ddl}>>"))
    return spark.range(1, numPartitions=1).select(rows).limit(len(records))


def create_empty_df(spark: SparkSession, ddl: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    return create_literal_df(spark, [], ddl)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, as in ``groupBy``, keeping the left key columns."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [F.equal_null(key, alias) for key, alias in right_aliases.items()]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def anti_join_large_table(
    df: DataFrame, large_df: DataFrame, keys_df: DataFrame
) -> DataFrame:
    """Anti-join ``df`` with a much larger table on the columns of ``keys_df``.

    ``keys_df`` must hold the distinct keys of ``df`` and be cheap to compute. Spark cannot
    broadcast the left side of an anti-join, so a plain one would shuffle every key of ``large_df``.
    Prefiltering with a semi-join lets Spark broadcast ``keys_df`` whenever it is small enough.
    """
    keys = keys_df.columns
    return df.join(
        large_df.select(keys).join(keys_df, keys, "left_semi"), keys, "left_anti"
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row per key according to ``order_by``, with all of its columns."""
    return top_n_per_key(df, keys, order_by, 1, "_place").drop("_place")


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``n`` rows per key by ``order_by``, numbered from 1 in ``rank_column``.

    Spark applies the limit both before and after the shuffle, so a hot key shuffles at most
    ``n`` rows from each input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_column, row_number).where(F.col(rank_column) <= n)

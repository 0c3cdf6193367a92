"""Staging for narrow tables of ids and counts, where small-file overhead dominates the cost."""

from __future__ import annotations

from pyspark.sql import DataFrame

from vacancymill.operators.staging import materialize

_FILES_PER_CORE = 2


def coalesce_for_write(df: DataFrame) -> DataFrame:
    """Coalesce shuffle partitions to write fewer files while still using all cores."""
    return df.coalesce(
        _FILES_PER_CORE * df.sparkSession.sparkContext.defaultParallelism
    )


def stage_coalesced(df: DataFrame) -> DataFrame:
    return materialize(coalesce_for_write(df))

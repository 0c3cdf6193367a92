"""Materialize intermediate results so they are computed once and survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from typing import Any, TypeVar
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from vacancymill.functions.base import alias_columns
from vacancymill.session import is_local
from vacancymill.sources import files

T = TypeVar("T")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``."""
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return tempfile.gettempdir()


@cache
def _get_application_dir(spark: SparkSession, parent: str) -> str:
    return files.create_temporary_folder(spark, parent)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in shared storage. Its contents are kept until the application ends."""
    return f"{_get_application_dir(spark, get_checkpoint_dir(spark))}/{prefix}-{uuid4().hex}"


def write_with_metrics(
    rows: DataFrame, path: str, partition_by: str | None = None, **metric_exprs: Column
) -> dict[str, Any]:
    """Write Parquet to a new path and return ``row_count`` and other metrics from the same pass."""
    observation = Observation()
    observed_df = rows.observe(
        observation, *alias_columns({"row_count": F.count("*"), **metric_exprs})
    )
    observed_df.write.parquet(path, partitionBy=partition_by)
    return observation.get


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the checkpoint directory and read them back.

    This truncates the lineage and gives Spark accurate size statistics, so a materialized join
    input is broadcast if it is under the session's threshold. Otherwise it is shuffled, and
    adaptive query execution can split a hot key, which it cannot do when joining directly to an
    aggregate's output.
    """
    path = new_scratch_path(rows.sparkSession, "staged")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, **metric_exprs: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also return ``row_count`` and the requested metrics."""
    path = new_scratch_path(rows.sparkSession, "staged")
    metrics = write_with_metrics(rows, path, **metric_exprs)
    return rows.sparkSession.read.schema(rows.schema).parquet(path), metrics


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently to improve cluster utilization."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]

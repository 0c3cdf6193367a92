"""Looks into physical plans and at what they really did."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameWriter


def _iter_plan_nodes(plan: JavaObject) -> Iterator[JavaObject]:
    yield plan
    if plan.nodeName() == "AdaptiveSparkPlan":
        yield from _iter_plan_nodes(plan.executedPlan())
    elif plan.nodeName().endswith("QueryStage"):
        yield from _iter_plan_nodes(plan.plan())
    for place in range(plan.children().size()):
        yield from _iter_plan_nodes(plan.children().apply(place))


def find_plan_nodes(rows: DataFrame, name: str = "") -> list[JavaObject]:
    """The nodes of the physical plan whose name contains ``name``."""
    plan = rows._jdf.queryExecution().executedPlan()
    return [node for node in _iter_plan_nodes(plan) if name in node.nodeName()]


def rows_scanned(rows: DataFrame) -> int:
    """Run the plan, and count the rows that came out of its Parquet scans."""
    rows.collect()
    scans = find_plan_nodes(rows, "Scan parquet")
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def get_shuffle_columns(rows: DataFrame) -> list[set[str]]:
    """The columns that each shuffle of the plan carries."""
    shuffles = (node for node in find_plan_nodes(rows) if node.nodeName() == "Exchange")
    return [set(shuffle.schema().fieldNames()) for shuffle in shuffles]


@contextmanager
def recorded_writes() -> Iterator[list[DataFrame]]:
    """Every DataFrame that is written as Parquet meanwhile."""
    written, write = [], DataFrameWriter.parquet

    def recording(
        writer: DataFrameWriter, *arguments: object, **options: object
    ) -> None:
        written.append(writer._df)
        write(writer, *arguments, **options)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", recording)
        yield written

"""Reads relational database tables over JDBC to migrate an existing installation."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, timedelta
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vacancymill.schemas import TableSpec


def build_date_predicates(
    spec: TableSpec, start: date, end: date, partitions: int
) -> list[str]:
    """Build up to ``partitions`` date range predicates that cover every row exactly once."""
    days = (end - start).days + 1
    splits = sorted(
        {start + timedelta(days * i // partitions) for i in range(partitions)} - {start}
    )
    if not splits:
        return ["1 = 1"]

    column = spec.dated_by
    time_suffix = "" if spec.types[column] == "date" else " 00:00:00"
    bounds = [f"'{split_date}{time_suffix}'" for split_date in splits]
    return [
        f"{column} < {bounds[0]} OR {column} IS NULL",
        *(
            f"{column} >= {lower} AND {column} < {upper}"
            for lower, upper in pairwise(bounds)
        ),
        f"{column} >= {bounds[-1]}",
    ]


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    spec: TableSpec,
    options: Mapping[str, str] | None = None,
    num_partitions: int = 8,
) -> DataFrame:
    """Read the columns in ``spec`` from a database table in parallel, partitioned by date range.

    Values are cast to the declared types. Columns missing from the source are filled with null.
    """
    options = {"preferTimestampNTZ": "true", "fetchsize": "10000", **(options or {})}
    query = f"SELECT MIN({spec.dated_by}) AS earliest, MAX({spec.dated_by}) AS latest FROM {table}"
    start, end = (
        spark.read.jdbc(url, f"({query}) dates", properties=options)
        .select(F.to_date("earliest"), F.to_date("latest"))
        .first()
    )
    predicates = (
        build_date_predicates(spec, start, end, num_partitions) if start else None
    )
    source_df = spark.read.jdbc(url, table, predicates=predicates, properties=options)

    source_columns = {name.lower() for name in source_df.columns}
    columns = [
        (F.col(name) if name in source_columns else F.lit(None))
        .cast(data_type)
        .alias(name)
        for name, data_type in spec.types.items()
    ]
    return source_df.select(columns)

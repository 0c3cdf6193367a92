"""Initialize a warehouse, migrate table schemas and import tables over JDBC."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacancymill.schemas import BRONZE, GOLD, SILVER, TableSpec
from vacancymill.sources.jdbc import read_jdbc
from vacancymill.sources.sinks import insert_if_absent
from vacancymill.sources.tables import StagedBatch, Table
from vacancymill.sources.warehouse import Warehouse

CORE_TABLES = (BRONZE, SILVER, *GOLD)


def migrate(warehouse: Warehouse) -> dict[str, list[str]]:
    """Create missing tables, add missing columns and return the added columns by table.

    The migration is idempotent and does not rewrite any rows.
    """
    added_columns = {}
    for spec in CORE_TABLES:
        table = warehouse[spec]
        table.create()
        if columns := table.add_missing_columns():
            added_columns[spec.name] = columns
    return added_columns


def count_nulls(table: Table, columns: Sequence[str]) -> DataFrame:
    """Count nulls in each of ``columns`` to show how many rows still need a backfill."""
    null_counts = [F.count_if(F.isnull(column)).alias(column) for column in columns]
    return (
        table.read()
        .agg(F.count("*").alias("row_count"), *null_counts)
        .unpivot("row_count", list(columns), "column_name", "null_count")
        .select(
            F.lit(table.spec.name).alias("table_name"),
            "column_name",
            "row_count",
            "null_count",
        )
    )


def import_table(
    warehouse: Warehouse,
    spec: TableSpec,
    url: str,
    source_table: str,
    options: Mapping[str, str] | None = None,
) -> StagedBatch:
    """Import a JDBC table, inserting only rows that are not already in the warehouse."""
    source_df = read_jdbc(warehouse.spark, url, source_table, spec, options)
    return insert_if_absent(warehouse[spec], source_df)

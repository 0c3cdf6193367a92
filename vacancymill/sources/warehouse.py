"""Access to tables in warehouse and export directories.

A *warehouse* contains the tables that the jobs maintain, one per subdirectory. An *export* contains
plain Parquet files or directories named ``<table>.parquet``. Reports can read from either.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from vacancymill.operators.staging import new_scratch_path
from vacancymill.schemas import TableSpec
from vacancymill.sources import files
from vacancymill.sources.tables import Table

# Typical Parquet row group size. A row group cannot be split across tasks.
_ROW_GROUP_BYTES = 128 * 2**20


def get_export_path(export_dir: str, spec: TableSpec) -> str:
    return f"{export_dir.rstrip('/')}/{spec.name}.parquet"


@dataclass(frozen=True)
class Warehouse:
    """The collection of tables under ``root``. Use ``warehouse[spec]`` to open one.

    A table that does not exist yet is seeded from the table of the same name in the
    ``starts_from`` directory if there is one, and starts empty otherwise.
    """

    spark: SparkSession
    root: str
    starts_from: str | None = None

    @classmethod
    def scratch(cls, spark: SparkSession, starts_from: str | None = None) -> Warehouse:
        """Create a temporary warehouse for trial runs that lasts until the application exits."""
        return cls(spark, new_scratch_path(spark, "warehouse"), starts_from)

    def __getitem__(self, spec: TableSpec) -> Table:
        return Table(self.spark, spec, self.path(spec.name), self._seed(spec))

    def existing(self, spec: TableSpec) -> Table:
        """Open a required input table, raising ``FileNotFoundError`` if it does not exist.

        Treating a mistyped path as an empty table could erase valid results.
        """
        table = self[spec]
        if not table.exists:
            raise FileNotFoundError(f"there is no table at {table.path}")
        return table

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def _seed(self, spec: TableSpec) -> str | None:
        if self.starts_from is None:
            return None
        source_table = Warehouse(self.spark, self.starts_from)[spec]
        if source_table.exists:
            return source_table.path
        export_path = get_export_path(self.starts_from, spec)
        return export_path if files.exists(self.spark, export_path) else None


def open_table(spark: SparkSession, data_dir: str, spec: TableSpec) -> Table:
    """Open a warehouse or export table for date-filtered reads."""
    return Table(
        spark,
        spec,
        Warehouse(spark, data_dir).path(spec.name),
        get_export_path(data_dir, spec),
    )


def read_table(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Read a warehouse or export table with its declared schema."""
    table = Warehouse(spark, data_dir)[spec]
    if table.exists:
        return table.read()
    return spark.read.schema(spec.ddl).parquet(get_export_path(data_dir, spec))


def repartition_small_input(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scan of a few small files across all cores before expensive per-row work.

    An input with enough files or bytes to use all cores is returned unchanged, without a shuffle.
    Pass the keys of a downstream join as ``keys`` to avoid a second shuffle in that join.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    is_small = files.is_small_input(df, parallelism, parallelism * _ROW_GROUP_BYTES)
    return df.repartition(parallelism, *keys) if is_small else df

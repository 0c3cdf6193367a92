"""File stream sources and a micro-batch runner using the ``availableNow`` trigger.

None of the streams use a watermark, because late-arriving rows must never be dropped.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

from vacancymill.schemas import TableSpec
from vacancymill.sources import files
from vacancymill.sources.tables import StagedBatch, Table
from vacancymill.sources.warehouse import Warehouse


@dataclass(frozen=True)
class FileStreamSource:
    """A streaming source over a Parquet file, or a directory scanned recursively for new files."""

    path: str
    files_per_batch: int | None = None

    @classmethod
    def following(
        cls, table: Table, files_per_batch: int | None = None
    ) -> FileStreamSource:
        """Create a source over a table's appends so far, excluding uncommitted writes and rewrites.

        Adopted data must be on the same file system as the table.
        """
        table_uri = urlsplit(files.qualify_path(table.spark, table.path))
        append_uris = [
            urlsplit(files.qualify_path(table.spark, entry.path))
            for entry in table.appends()
        ]
        if any(uri[:2] != table_uri[:2] for uri in append_uris):
            raise ValueError(f"{table.path} has adopted data on another file system")
        joined_paths = ",".join(uri.path.lstrip("/") for uri in append_uris)
        glob_pattern = (
            f"/{{{joined_paths}}}" if append_uris else f"{table_uri.path}/{{nothing}}"
        )
        return cls(table_uri._replace(path=glob_pattern).geturl(), files_per_batch)

    def read(self, spark: SparkSession, spec: TableSpec) -> DataFrame:
        # By default, Spark ignores files more than a week older than the newest file.
        options = {"recursiveFileLookup": True, "maxFileAge": "36500d"}
        if self.files_per_batch:
            options["maxFilesPerTrigger"] = self.files_per_batch
        reader = spark.readStream.schema(spec.ddl).options(**options)
        if not files.is_file(spark, self.path):
            return reader.parquet(self.path)
        # The file source only accepts directories and globs, so pass a single file as a glob.
        return reader.parquet(f"{self.path[:-1]}[{self.path[-1]}]")


@dataclass(frozen=True)
class MicroBatch:
    """A streaming micro-batch. Spark may replay the last one after a restart."""

    rows: DataFrame
    progress: dict[str, int]

    def was_applied_to(self, table: Table) -> bool:
        """Return whether an earlier attempt committed this batch's ``progress`` to ``table``."""
        return all(
            table.progress_of(writer_id) == batch_id
            for writer_id, batch_id in self.progress.items()
        )

    def unseen(self, df: DataFrame, seen_table: Table) -> StagedBatch:
        """Stage the distinct rows of ``df`` not yet in ``seen_table``, without committing them.

        This deduplicates without streaming state. Duplicates have the same timestamp, so only this
        batch's date partitions are read, regardless of how much history the table holds.
        """
        deduplicated_df = df.select(seen_table.spec.columns).distinct()
        if seen_table.exists:
            deduplicated_df = deduplicated_df.join(
                seen_table.read(seen_table.days_of(df)),
                list(seen_table.spec.key),
                "left_anti",
            )
        return seen_table.write(deduplicated_df)


def run_available_now(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[MicroBatch], None],
    output_mode: str = "append",
) -> None:
    """Run ``process_batch`` on all data added since the stream ``name`` last ran, then stop."""

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query ID is stored in the checkpoint, so it changes exactly when batch IDs reset.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        process_batch(MicroBatch(batch_df, {f"{name}/{query_id}": batch_id}))

    query = (
        stream_df.writeStream.foreachBatch(on_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", warehouse.path(f"_checkpoints/{name}"))
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()

"""Table write operations used by the jobs. Each change is committed atomically."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacancymill.operators.frames import first_per_key, anti_join_large_table
from vacancymill.operators.keys import validate_keys
from vacancymill.operators.staging import materialize
from vacancymill.sources.tables import StagedBatch, Table


def write_checked(table: Table, rows: DataFrame) -> StagedBatch:
    """Stage a batch and validate its keys without publishing it."""
    batch = table.write(rows)
    validate_keys(batch.rows, table.spec)
    return batch


def insert(table: Table, rows: DataFrame) -> StagedBatch:
    """Append ``rows`` atomically, failing if any key is null, duplicated or already exists."""
    batch = table.write(rows)
    validate_keys(batch.rows, table.spec, stored=table.read())
    table.publish(batch)
    return batch


def insert_if_absent(
    table: Table, rows: DataFrame, order_by: Sequence[str] = ()
) -> StagedBatch:
    """Append the first row, sorted by ``order_by``, for each key not already in the table.

    Existing keys are never overwritten, so the load is idempotent.
    """
    key = list(table.spec.key)
    deduped_df = first_per_key(rows, key, order_by or key)
    batch = table.write(
        anti_join_large_table(deduped_df, table.read(), rows.select(key).distinct())
    )
    table.publish(batch)
    return batch


def replace_days(table: Table, rows: DataFrame, days: Collection[date]) -> StagedBatch:
    """Overwrite the partitions for ``days`` with ``rows``. Days with no new rows are cleared."""
    batch = write_checked(table, rows)
    if unexpected_days := batch.days.difference(days):
        raise ValueError(
            f"{table.spec.name}: rows dated {min(unexpected_days)} are outside the given days"
        )
    table.publish(batch, replacing=days)
    return batch


def update_by_key(
    table: Table, updates_df: DataFrame, days: Collection[date] | None = None
) -> None:
    """Update existing rows, matched by key, with the non-key columns of ``updates_df``.

    Only date partitions with matching rows are rewritten; pass ``days`` if they are already known.
    Unmatched updates are ignored, and multiple updates for one existing row fail the write.
    """
    key = list(table.spec.key)
    if days is None:
        updates_df = materialize(updates_df)
        days = table.days_of(table.read().join(updates_df, key, "left_semi"))
    if not days:
        return

    update_columns = [name for name in updates_df.columns if name not in key]
    updates_by_key_df = updates_df.groupBy(key).agg(
        F.count("*").alias("_updates"), F.first(F.struct(*update_columns)).alias("_new")
    )
    duplicate_key_error = F.raise_error(
        f"{table.spec.name}: more than one update for a key"
    )
    assignments = {
        name: F.when(F.isnull("_updates"), F.col(name))
        .when(F.col("_updates") == 1, F.col(f"_new.{name}"))
        .otherwise(duplicate_key_error)
        for name in update_columns
    }
    merged_df = (
        table.read(days).join(updates_by_key_df, key, "left").withColumns(assignments)
    )
    table.publish(table.write(merged_df), replacing=days)


def upsert(table: Table, rows: DataFrame) -> None:
    """Insert ``rows``, replacing any existing rows with the same key."""
    key = list(table.spec.key)
    new_batch = table.write(rows)
    if table.spec.dated_by in (*key, None):
        days = new_batch.days
    else:
        days = table.days_of(table.read().join(new_batch.rows, key, "left_semi"))

    batches = [new_batch]
    if table.may_hold(days):
        batches.append(
            table.write(table.read(days).join(new_batch.rows, key, "left_anti"))
        )
    table.publish(*batches, replacing=days)


def compact(table: Table, days: Collection[date] | None = None) -> None:
    """Compact ``days``, or the whole table, into one batch of evenly sized files grouped by day."""
    batch = table.write(table.read(days), regroup=True)
    table.publish(batch, replacing=batch.days)

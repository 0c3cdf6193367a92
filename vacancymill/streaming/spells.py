"""Sessionizes each posting's deliveries into spells (periods of continuous listing)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vacancymill.operators.staging import materialize, materialize_with_metrics
from vacancymill.schemas import ARRIVALS, TableSpec
from vacancymill.sources.warehouse import Warehouse
from vacancymill.streaming.runner import FileStreamSource, MicroBatch, run_available_now

LISTING_SPELLS = TableSpec(
    "listing_spells",
    "job_id string, spell_start timestamp_ntz, spell_end timestamp_ntz, deliveries bigint",
    key=("job_id", "spell_start"),
    dated_by="spell_start",
)

SEEN_DELIVERIES = TableSpec(
    "seen_deliveries",
    "arrival_seq bigint, job_id string, ingested_at timestamp_ntz",
    key=("arrival_seq",),
    dated_by="ingested_at",
)

# Maximum inactivity gap within a spell. It exceeds a day, so same-day deliveries are never split.
SESSION_GAP_HOURS = 72


def _aggregate_spells(spells_df: DataFrame, group_col: str) -> DataFrame:
    return (
        spells_df.groupBy("job_id", group_col)
        .agg(
            F.min("spell_start").alias("spell_start"),
            F.max("spell_end").alias("spell_end"),
            F.sum("deliveries").alias("deliveries"),
        )
        .drop(group_col)
    )


def build_daily_spells(deliveries_df: DataFrame) -> DataFrame:
    """Pre-aggregate to one spell per posting and day, limiting even hot keys to one row per day."""
    events_df = deliveries_df.selectExpr(
        "job_id",
        "to_date(ingested_at) AS day",
        "ingested_at AS spell_start",
        "ingested_at AS spell_end",
        "1 AS deliveries",
    )
    return _aggregate_spells(events_df, "day")


def merge_spells(spells_df: DataFrame) -> DataFrame:
    """Merge each posting's spells that overlap or are at most ``SESSION_GAP_HOURS`` apart."""
    window_spec = Window.partitionBy("job_id").orderBy("spell_start", "spell_end")
    prev_max_end = F.max("spell_end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    exceeds_gap = F.col("spell_start") > prev_max_end + F.expr(
        f"INTERVAL {SESSION_GAP_HOURS} HOURS"
    )
    sessionized_df = spells_df.withColumn("is_return", exceeds_gap).withColumn(
        "spell_no", F.count_if("is_return").over(window_spec)
    )
    return _aggregate_spells(sessionized_df, "spell_no")


def track_listing_spells(warehouse: Warehouse, source: FileStreamSource) -> None:
    """Merge new deliveries into the stored spells. A late delivery may merge two existing spells."""
    table = warehouse[LISTING_SPELLS]
    seen_table = warehouse[SEEN_DELIVERIES]

    def process_batch(batch: MicroBatch) -> None:
        if batch.was_applied_to(seen_table):
            return
        staged_deliveries = batch.unseen(batch.rows, seen_table)
        # Commit the spells first: until the IDs are committed, a replay finds the same new rows.
        if not batch.was_applied_to(table):
            incoming_df = materialize(build_daily_spells(staged_deliveries.rows))
            affected_df, metrics = materialize_with_metrics(
                table.read().join(incoming_df, "job_id", "left_semi"),
                days=F.collect_set(table.day),
            )
            unchanged_df = table.read(metrics["days"]).join(
                incoming_df, "job_id", "left_anti"
            )
            staged_spells = table.write(
                merge_spells(affected_df.unionByName(incoming_df)).unionByName(
                    unchanged_df
                )
            )
            table.publish(
                staged_spells, replacing=metrics["days"], progress=batch.progress
            )
        seen_table.publish(staged_deliveries, progress=batch.progress)

    deliveries_df = source.read(warehouse.spark, ARRIVALS).where("job_id IS NOT NULL")
    run_available_now(
        warehouse,
        table.spec.name,
        deliveries_df.select(SEEN_DELIVERIES.columns),
        process_batch,
    )

"""Counts unique postings by their earliest delivery, including arbitrarily late-arriving data."""

from __future__ import annotations

from pyspark.sql import functions as F

from vacancymill.operators.frames import first_per_key
from vacancymill.operators.staging import materialize_with_metrics
from vacancymill.plans.bronze import ARRIVAL_ORDER
from vacancymill.plans.gold import count_arrivals_by_day
from vacancymill.schemas import ARRIVALS, TableSpec
from vacancymill.sources.warehouse import Warehouse
from vacancymill.streaming.runner import FileStreamSource, MicroBatch, run_available_now

FIRST_DELIVERIES = TableSpec(
    "first_deliveries",
    "job_id string, ingested_at timestamp_ntz, arrival_seq bigint, category string, country string",
    key=("job_id",),
    dated_by="ingested_at",
)

NEW_POSTING_COUNTS = TableSpec(
    "new_posting_counts",
    "ingest_date date, category string, country string, new_postings bigint",
    key=("ingest_date", "category", "country"),
    dated_by="ingest_date",
    nullable_keys=("category",),
)


def track_new_postings(warehouse: Warehouse, source: FileStreamSource) -> None:
    """Incrementally update the daily counts of new postings.

    A late delivery that predates the stored one can move its posting to another group, and a
    streaming aggregation cannot retract the old count. The affected date partitions are recomputed
    instead.
    """
    deliveries_table = warehouse[FIRST_DELIVERIES]
    counts_table = warehouse[NEW_POSTING_COUNTS]
    sort_key = F.struct(*ARRIVAL_ORDER)

    def process_batch(batch: MicroBatch) -> None:
        incoming_df = first_per_key(batch.rows, ["job_id"], ARRIVAL_ORDER)
        existing_df = (
            deliveries_table.read()
            .join(batch.rows.select("job_id").distinct(), "job_id", "left_semi")
            .select("job_id", sort_key.alias("known"))
        )
        is_earliest = F.isnull("known") | (sort_key < F.col("known"))
        updates_df, metrics = materialize_with_metrics(
            existing_df.join(incoming_df, "job_id", "right").where(is_earliest),
            gained=F.collect_set(deliveries_table.day),
            lost=F.collect_set(F.to_date("known.ingested_at")),
        )
        affected_days = {*metrics["gained"], *metrics["lost"]}
        if not affected_days:
            return
        unchanged_df = deliveries_table.read(affected_days).join(
            updates_df, "job_id", "left_anti"
        )
        staged_deliveries = deliveries_table.write(
            unchanged_df.unionByName(updates_df.drop("known"))
        )
        # Commit the counts first: until the deliveries are committed, a replay finds the same days.
        counts_table.publish(
            counts_table.write(count_arrivals_by_day(staged_deliveries.rows)),
            replacing=affected_days,
        )
        deliveries_table.publish(staged_deliveries, replacing=affected_days)

    deliveries_df = source.read(warehouse.spark, ARRIVALS).where("job_id IS NOT NULL")
    run_available_now(
        warehouse,
        counts_table.spec.name,
        deliveries_df.select(FIRST_DELIVERIES.columns),
        process_batch,
    )

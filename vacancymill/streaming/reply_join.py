"""Incrementally joins model replies to postings to measure enrichment latency.

Either side may arrive first and arbitrarily late. A stream-stream join would need unbounded state
for both sides, with all calls for a posting in one partition. Both sides are stored in tables
instead: each micro-batch reads only the date partitions it can match and runs a skew-aware batch
join.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacancymill.functions.replies import has_reply
from vacancymill.operators.frames import union_all
from vacancymill.operators.staging import run_concurrently
from vacancymill.schemas import BRONZE, MODEL_CALLS, TableSpec
from vacancymill.sources.warehouse import Warehouse
from vacancymill.streaming.runner import FileStreamSource, MicroBatch, run_available_now

SEEN_POSTINGS = TableSpec(
    "seen_postings",
    "job_id string, country string, ingested_at timestamp_ntz",
    key=("job_id",),
    dated_by="ingested_at",
)

SEEN_REPLIES = TableSpec(
    "seen_replies",
    "call_id bigint, job_id string, task string, called_at timestamp_ntz",
    key=("call_id",),
    dated_by="called_at",
)

REPLY_DELAYS = TableSpec(
    "reply_delays",
    "call_id bigint, job_id string, task string, country string, delay_s bigint",
    key=("call_id",),
)


def match_replies(postings_df: DataFrame, replies_df: DataFrame) -> DataFrame:
    """Join postings to replies within 24 hours after ingestion, adding the delay in seconds."""
    return (
        postings_df.join(replies_df, "job_id")
        .where("called_at BETWEEN ingested_at AND ingested_at + INTERVAL 24 HOURS")
        .withColumn("delay_s", F.expr("CAST(called_at - ingested_at AS BIGINT)"))
    )


def _include_shifted_days(days: Collection[date], offset: int) -> set[date]:
    return {*days, *(day + timedelta(offset) for day in days)}


def track_reply_delays(
    warehouse: Warehouse,
    bronze_source: FileStreamSource,
    calls_source: FileStreamSource,
) -> None:
    """Append each new reply-posting match to the reply delays table exactly once."""
    spark = warehouse.spark
    postings_table, replies_table, delays_table = (
        warehouse[spec] for spec in (SEEN_POSTINGS, SEEN_REPLIES, REPLY_DELAYS)
    )

    def process_batch(batch: MicroBatch) -> None:
        staged_postings, staged_replies = run_concurrently(
            spark,
            lambda: postings_table.write(batch.rows.where("call_id IS NULL")),
            lambda: batch.unseen(
                batch.rows.where("call_id IS NOT NULL"), replies_table
            ),
        )
        existing_postings_df = postings_table.read(
            _include_shifted_days(staged_replies.days, -1)
        )
        existing_replies_df = replies_table.read(
            _include_shifted_days(staged_postings.days, 1)
        )
        join_inputs = [
            (
                existing_postings_df.unionByName(staged_postings.rows),
                staged_replies.rows,
            ),
            (staged_postings.rows, existing_replies_df),
        ]
        staged_matches = delays_table.write(
            union_all(match_replies(*pair) for pair in join_inputs)
        )
        # Commit the matches first: they are only correct while the other two tables are unchanged.
        for table, staged in (
            (delays_table, staged_matches),
            (postings_table, staged_postings),
            (replies_table, staged_replies),
        ):
            if not batch.was_applied_to(table):
                table.publish(staged, progress=batch.progress)

    replies_df = (
        calls_source.read(spark, MODEL_CALLS)
        .where(has_reply())
        .select(SEEN_REPLIES.columns)
    )
    postings_df = bronze_source.read(spark, BRONZE).select(SEEN_POSTINGS.columns)
    combined_df = replies_df.unionByName(postings_df, allowMissingColumns=True)
    run_available_now(warehouse, REPLY_DELAYS.name, combined_df, process_batch)

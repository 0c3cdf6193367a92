"""Tracks each posting's change history (SCD Type 2), which first-write-wins loading discards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacancymill.functions.text import fingerprint
from vacancymill.operators.ordered import (
    OrderedGroups,
    group_sum,
    next_row,
    previous_row,
    row_number,
)
from vacancymill.plans.bronze import ARRIVAL_ORDER
from vacancymill.schemas import POSTING_VERSIONS
from vacancymill.sources.tables import UNDATED_PARTITION_DATE, StagedBatch
from vacancymill.sources.warehouse import Warehouse

_TRACKED_COLUMNS = ("title", "description", "salary_min", "salary_max")


def build_version_history(arrivals_df: DataFrame) -> DataFrame:
    """Return one row per run of consecutive deliveries with the same title, description and salary.

    Reverting to earlier content creates a new version. Descriptions are compared by hash to avoid
    shuffling the full text.
    """
    deliveries_df = (
        arrivals_df.where("job_id IS NOT NULL")
        .withColumn("description", fingerprint("description"))
        .select("job_id", *ARRIVAL_ORDER, *_TRACKED_COLUMNS)
        .distinct()
    )
    version_starts = (
        OrderedGroups.of(deliveries_df, ["job_id"], ARRIVAL_ORDER)
        .with_measures(
            before=previous_row(*_TRACKED_COLUMNS),
            place=row_number(),
            last_place=group_sum(F.lit(1)),
        )
        .where(~F.equal_null("before", F.struct(*_TRACKED_COLUMNS)))
        .with_measures(
            version_no=row_number(), successor=next_row("ingested_at", "place")
        )
    )
    return version_starts.rows.selectExpr(
        "job_id",
        "version_no",
        "title",
        "salary_min",
        "salary_max",
        "ingested_at AS valid_from",
        "successor.ingested_at AS valid_to",
        "coalesce(successor.place, last_place + 1) - place AS deliveries",
    )


def rebuild_versions(warehouse: Warehouse, arrivals_df: DataFrame) -> StagedBatch:
    """Rebuild the version history from the full feed ``arrivals_df`` and overwrite the table."""
    table = warehouse[POSTING_VERSIONS]
    batch = table.write(build_version_history(arrivals_df))
    table.publish(batch, replacing=[UNDATED_PARTITION_DATE])
    return batch

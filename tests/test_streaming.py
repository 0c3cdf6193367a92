"""Streaming results must match batch results regardless of ordering, batching or crashes."""

from __future__ import annotations

import os
import shutil
from pathlib import Path

import pytest

from tests.builders import (
    make_search_result,
    at,
    collect_by_job_id,
    day,
    list_files,
    create_df,
    page,
    posting,
    populate_table,
    write_parquet_file,
)
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.faults import crash_on_publish
from tests.generated import generate_edge_case_tables
from vacancymill.rules import Rules
from vacancymill.schemas import (
    ARRIVALS,
    BRONZE,
    MODEL_CALLS,
    REJECTED_POSTINGS,
    SEARCH_PAGES,
    SILVER,
)
from vacancymill.sources import sinks
from vacancymill.sources.rule_lists import load_terms
from vacancymill.sources.warehouse import Warehouse
from vacancymill.sql_text import load_sql
from vacancymill.streaming import aggregates, reply_join, spells
from vacancymill.streaming.refresh import refresh_postings
from vacancymill.streaming.runner import FileStreamSource

NUM_PARTS = 3


class LandingZone:
    """Splits an edge-case table into input files that arrive out of event-time order."""

    def __init__(self, base_dir: Path, spec) -> None:
        self.spec = spec
        self.folder = base_dir / spec.name
        self.rows = generate_edge_case_tables(seed=1)[spec]
        self.feed = FileStreamSource(str(self.folder), files_per_batch=1)

    def deliver(self, part: int) -> None:
        write_parquet_file(
            self.folder / f"{part}.parquet", self.spec, self.rows[part::NUM_PARTS]
        )


def run_with_crashes(run_stream, landing_zones, *table_specs) -> None:
    """Run all micro-batches, crashing the second one after each table commit in turn."""
    for part in range(NUM_PARTS):
        for landing_zone in landing_zones:
            landing_zone.deliver(part)
        if part != 1:
            run_stream()
            continue
        for spec in table_specs:
            with crash_on_publish(spec, after=True):
                run_stream()


def test_listing_spells(warehouse, awkward, tmp_path):
    arrivals = LandingZone(tmp_path, ARRIVALS)
    output_spec = spells.LISTING_SPELLS
    run_with_crashes(
        lambda: spells.track_listing_spells(warehouse, arrivals.feed),
        [arrivals],
        output_spec,
        spells.SEEN_DELIVERIES,
    )
    assert not list(Path(warehouse.root).glob("_checkpoints/*/state"))
    assert_matches_sql(
        warehouse[output_spec].read(), load_sql("stream_listing_spells"), awkward
    )


def test_weekly_skills(spark, warehouse, awkward, tmp_path):
    bronze = LandingZone(tmp_path, BRONZE)
    output_spec = aggregates.WEEKLY_SKILL_DEMAND
    terms = load_terms(spark, awkward)
    run_with_crashes(
        lambda: aggregates.track_weekly_skills(warehouse, bronze.feed, terms),
        [bronze],
        output_spec,
    )
    assert_matches_sql(
        warehouse[output_spec].read(), load_sql("stream_weekly_skill_demand"), awkward
    )


def test_rate_limits(warehouse, awkward, tmp_path):
    calls = LandingZone(tmp_path, MODEL_CALLS)
    output_spec = aggregates.RATE_LIMIT_WINDOWS
    run_with_crashes(
        lambda: aggregates.track_rate_limits(warehouse, calls.feed),
        [calls],
        output_spec,
        aggregates.SEEN_CALLS,
    )
    assert not list(Path(warehouse.root).glob("_checkpoints/*/state"))
    assert_matches_sql(
        warehouse[output_spec].read(), load_sql("stream_rate_limit_windows"), awkward
    )


def test_reply_delays(warehouse, awkward, tmp_path):
    bronze = LandingZone(tmp_path, BRONZE)
    calls = LandingZone(tmp_path, MODEL_CALLS)
    run_with_crashes(
        lambda: reply_join.track_reply_delays(warehouse, bronze.feed, calls.feed),
        [bronze, calls],
        reply_join.REPLY_DELAYS,
        reply_join.SEEN_POSTINGS,
        reply_join.SEEN_REPLIES,
    )
    delays_df = warehouse[reply_join.REPLY_DELAYS].read()
    assert assert_matches_sql(delays_df, load_sql("stream_reply_join"), awkward) > 50


def test_late_file_with_old_mtime_merges_two_spells(warehouse, tmp_path):
    def write_arrivals(file_name: str, *day_offsets: int) -> str:
        rows = [
            posting("a", arrival_seq=offset, ingested_at=at(offset))
            for offset in day_offsets
        ]
        return write_parquet_file(tmp_path / "feed" / file_name, ARRIVALS, rows)

    source = FileStreamSource(str(tmp_path / "feed"))
    table = warehouse[spells.LISTING_SPELLS]
    write_arrivals("first.parquet", 0, 6)
    spells.track_listing_spells(warehouse, source)
    assert table.read().count() == 2

    os.utime(write_arrivals("late.parquet", 3), (1e9, 1e9))
    spells.track_listing_spells(warehouse, source)
    assert_same_rows(table.read(), [("a", at(0), at(6), 3)])


def test_batches_from_new_checkpoint_are_not_skipped_as_replays(
    spark, warehouse, tmp_path
):
    new_warehouse = Warehouse(spark, str(tmp_path / "successor"), warehouse.root)
    for index, target in enumerate((warehouse, new_warehouse)):
        path = write_parquet_file(
            tmp_path / f"{index}.parquet", ARRIVALS, [posting("a", arrival_seq=index)]
        )
        spells.track_listing_spells(target, FileStreamSource(path))
    assert collect_by_job_id(
        new_warehouse[spells.LISTING_SPELLS].read(), "deliveries"
    ) == {"a": 2}


def test_refresh_is_idempotent_and_skips_processed_files(warehouse, tmp_path):
    source = FileStreamSource(str(tmp_path / "pages"))
    first_path = write_parquet_file(
        tmp_path / "pages" / "a" / "0.parquet",
        SEARCH_PAGES,
        [page(1, make_search_result(1), None)],
    )
    refresh_postings(warehouse, source, Rules())
    # Corrupt the processed file so that any attempt to reread it fails.
    Path(first_path).write_bytes(b"no longer Parquet")

    next_year_page = page(
        2,
        make_search_result(1, title="Edited"),
        make_search_result(2),
        fetched_at=at(365),
    )
    write_parquet_file(
        tmp_path / "pages" / "b" / "0.parquet",
        SEARCH_PAGES,
        [page(1, make_search_result(1), None), next_year_page],
    )
    with crash_on_publish(SILVER):
        refresh_postings(warehouse, source, Rules())
    refresh_postings(warehouse, source, Rules())
    assert collect_by_job_id(warehouse[BRONZE].read(), "ingested_at") == {
        "1": at(),
        "2": at(365),
    }
    assert collect_by_job_id(warehouse[SILVER].read(), "title") == {
        "1": "Engineer",
        "2": "Engineer",
    }
    assert warehouse[REJECTED_POSTINGS].read().count() == 1

    files_before = list_files(warehouse.root)
    refresh_postings(warehouse, source, Rules())
    assert list_files(warehouse.root) == files_before


@pytest.mark.parametrize("adopted", [0, 1])
def test_table_stream_reads_each_appended_row_exactly_once(spark, tmp_path, adopted):
    def make_salary_rows(job_id: str) -> list[dict]:
        return [posting(job_id, salary_min=1, salary_max=3)]

    def run_stream_and_count() -> int:
        aggregates.track_salaries(
            warehouse, FileStreamSource.following(warehouse[SILVER])
        )
        return sum(
            row.total_salary_postings
            for row in warehouse[aggregates.RUNNING_SALARIES].read().collect()
        )

    if adopted:
        write_parquet_file(
            tmp_path / "export" / f"{SILVER.name}.parquet",
            SILVER,
            make_salary_rows("adopted"),
        )
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), str(tmp_path / "export"))
    assert run_stream_and_count() == adopted

    silver = populate_table(warehouse, SILVER, make_salary_rows("a"))
    silver.write(create_df(spark, SILVER, make_salary_rows("never published")))
    sinks.compact(silver, [day()])
    populate_table(warehouse, SILVER, make_salary_rows("b"))
    assert run_stream_and_count() == adopted + 2

"""Tests for physical plan properties that affect query scalability."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout

import pytest

from tests.builders import at, posting, populate_table
from tests.plans import recorded_writes, rows_scanned
from vacancymill.catalog import QUERIES
from vacancymill.operators.frames import first_per_key
from vacancymill.plans import gold
from vacancymill.schemas import ARRIVALS, BRONZE, SEARCH_PAGES, SILVER
from vacancymill.sources.pages import parse_pages
from vacancymill.sources.sinks import compact
from vacancymill.sources.warehouse import read_table, repartition_small_input


def get_query_plan(df) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def get_scanned_columns(df) -> set[str]:
    schemas = re.findall(r"ReadSchema: struct<(.*)>", get_query_plan(df))
    return set(re.findall(r"(\w+):", ",".join(schemas)))


@pytest.mark.parametrize("name", ["tag_skills", "tagger_model_agreement"])
def test_text_is_tokenized_once(spark, supplied, name):
    assert (
        get_query_plan(QUERIES[name](spark, supplied)).count("regexp_extract_all") == 1
    )


def test_pages_are_parsed_once_without_shuffle(spark, supplied):
    plan = get_query_plan(parse_pages(read_table(spark, supplied, SEARCH_PAGES)))
    assert plan.count("parseJson") == 1 and "Exchange" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "salary_vs_published",
        "posting_volume_spikes",
        "skill_pairs",
        "forecast_new_postings",
    ],
)
def test_range_and_pair_queries_avoid_cross_joins(spark, supplied, name):
    assert not re.search(
        "Cartesian|NestedLoop", get_query_plan(QUERIES[name](spark, supplied))
    )


def test_snapshots_prune_text_columns(spark, supplied):
    shares_df = gold.skills_by_category(read_table(spark, supplied, SILVER))
    assert get_scanned_columns(shares_df) == {"country", "category", "skills"}
    assert get_scanned_columns(QUERIES["ingest_lag"](spark, supplied)).isdisjoint(
        {"title", "description"}
    )


def test_filters_are_pushed_down_to_scan(spark, supplied):
    top_skills_df = QUERIES["top_skills_by_category"](spark, supplied, country="us")
    assert re.search(
        r"PushedFilters: .*EqualTo\(country,us\)", get_query_plan(top_skills_df)
    )


@pytest.mark.parametrize("name", ["filter_ingest_day", "count_new_postings"])
def test_single_day_query_skips_other_days_after_compaction(spark, warehouse, name):
    populate_table(
        warehouse, BRONZE, [posting(str(n), ingested_at=at(n % 10)) for n in range(100)]
    )
    compact(warehouse[BRONZE])
    assert rows_scanned(QUERIES[name](spark, warehouse.root)) == 10


@pytest.mark.parametrize("name", ["backfill_clean_skills", "sink_update_by_key"])
def test_update_evaluates_regexes_in_single_pass(spark, supplied, name):
    with recorded_writes() as written_dfs:
        QUERIES[name](spark, supplied)
    assert [
        bool(re.search("RLIKE|regexp_", get_query_plan(df))) for df in written_dfs
    ] == [True, False]


def test_hot_key_duplicates_are_dropped_before_shuffle(spark, supplied):
    deduped_df = first_per_key(
        read_table(spark, supplied, ARRIVALS), ["job_id"], ["arrival_seq"]
    )
    assert re.search(
        r"row_number\(\), 1, Partial.*Exchange", get_query_plan(deduped_df), re.DOTALL
    )


def test_only_inputs_with_few_files_are_repartitioned(spark, supplied, tmp_path):
    repartitioned_df = repartition_small_input(read_table(spark, supplied, SILVER))
    assert "Exchange" in get_query_plan(repartitioned_df)
    repartitioned_df.write.parquet(str(tmp_path / "many"))
    assert "Exchange" not in get_query_plan(
        repartition_small_input(spark.read.parquet(str(tmp_path / "many")))
    )

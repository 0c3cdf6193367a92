"""Tests for gold snapshot publishing, the daily pipeline and warehouse setup."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrameReader

from tests.builders import (
    make_search_result,
    at,
    day,
    list_files,
    page,
    posting,
    populate_table,
    create_df_from_tuples,
    write_parquet_file,
)
from tests.comparison import assert_same_rows
from tests.faults import crash_on_publish
from vacancymill.operators.frames import union_all
from vacancymill.operators.keys import KeyViolationError, SchemaMismatchError
from vacancymill.plans import gold
from vacancymill.plans.daily import run_daily
from vacancymill.plans.migrate import CORE_TABLES, import_table, migrate
from vacancymill.rules import DEFAULT_ROLES, Rules
from vacancymill.schemas import (
    BRONZE,
    DEMAND_HISTORY,
    GOLD,
    ROLE_SKILL_HISTORY,
    SALARY_HISTORY,
    SEARCH_PAGES,
    SILVER,
    SKILL_HISTORY,
)
from vacancymill.sources.jdbc import read_jdbc


@pytest.fixture
def stocked(warehouse):
    bronze_rows = [posting(job_id) for job_id in ("1", "3")]
    bronze_rows += [posting(job_id, ingested_at=at(-1)) for job_id in ("2", "4", "5")]
    populate_table(
        warehouse,
        BRONZE,
        [*bronze_rows, posting("6", country="ca", category="engineering-jobs")],
    )
    engineer_fields = {"role_type": "data_engineering", "salary_is_predicted": True}
    silver_rows = [
        posting(
            "1",
            salary_min=100,
            salary_max=200,
            skills=["Python", "SQL"],
            **engineer_fields,
        ),
        posting("2", salary_min=50, skills=["Python"], **engineer_fields),
        posting("3", salary_min=80, salary_max=120, skills=[], role_type="other"),
        posting("4"),
        posting("5", country="ca", skills=["Excel"], role_type="accounting"),
    ]
    populate_table(warehouse, SILVER, silver_rows)
    return warehouse


@pytest.fixture
def pages(tmp_path):
    rows = [
        page(
            1,
            make_search_result(1, salary_min=1, salary_max=3),
            make_search_result(2),
            None,
        )
    ]
    return write_parquet_file(tmp_path / "pages" / "0.parquet", SEARCH_PAGES, rows)


def read_snapshot_metrics(warehouse, spec):
    return warehouse[spec].read([day()]).drop("snapshot_date", "aggregated_at")


def test_refresh_snapshots_computes_expected_metrics(stocked):
    gold.refresh_snapshots(stocked, day(), DEFAULT_ROLES, at(hours=1))
    assert_same_rows(
        read_snapshot_metrics(stocked, DEMAND_HISTORY),
        [("it-jobs", "us", 4, 2), ("it-jobs", "ca", 1, 0)],
    )
    assert_same_rows(
        read_snapshot_metrics(stocked, SALARY_HISTORY),
        [("it-jobs", "us", 2, 1, 125.0, 90.0, 160.0)],
    )
    assert_same_rows(
        read_snapshot_metrics(stocked, SKILL_HISTORY).drop("category"),
        [
            ("Python", "us", 2, 4, 50.0),
            ("SQL", "us", 1, 4, 25.0),
            ("Excel", "ca", 1, 1, 100.0),
        ],
    )
    assert_same_rows(
        read_snapshot_metrics(stocked, ROLE_SKILL_HISTORY).drop("country"),
        [
            ("Python", "data_engineering", 2, 2, 100.0),
            ("SQL", "data_engineering", 1, 2, 50.0),
        ],
    )
    timestamps_df = union_all(
        stocked[spec].read().select("aggregated_at") for spec in GOLD
    )
    assert_same_rows(timestamps_df.distinct(), [(at(hours=1),)])


def test_refresh_overwrites_only_target_date_even_with_empty_snapshot(stocked):
    stale_row = {"skill": "COBOL", "country": "us", "role_type": "devops"}
    table = populate_table(
        stocked,
        ROLE_SKILL_HISTORY,
        [stale_row | {"snapshot_date": date} for date in (day(-1), day())],
    )
    gold.refresh_snapshots(stocked, day(), roles=[])
    assert_same_rows(
        table.read().select("snapshot_date", "skill"), [(day(-1), "COBOL")]
    )


def test_key_violation_in_one_snapshot_blocks_publishing_all(stocked):
    silver_df = stocked[SILVER].read()
    duplicated_df = gold.salaries(silver_df).union(gold.salaries(silver_df))
    with pytest.raises(KeyViolationError):
        gold.publish_snapshots(
            stocked,
            {
                SKILL_HISTORY: gold.skills_by_category(silver_df),
                SALARY_HISTORY: duplicated_df,
            },
            day(),
        )
    assert stocked[SKILL_HISTORY].read().count() == 0


@pytest.mark.parametrize(
    "failing", [BRONZE, SILVER, SKILL_HISTORY], ids=lambda spec: spec.name
)
def test_daily_run_stops_at_failed_stage_and_completes_on_rerun(
    warehouse, pages, failing
):
    with crash_on_publish(failing):
        run_daily(warehouse, pages, day(), Rules())
    assert all(
        warehouse[spec].read().isEmpty()
        for spec in CORE_TABLES[CORE_TABLES.index(failing) :]
    )

    run_daily(warehouse, pages, day(), Rules())
    assert_same_rows(
        read_snapshot_metrics(warehouse, DEMAND_HISTORY), [("it-jobs", "us", 2, 2)]
    )
    assert_same_rows(
        read_snapshot_metrics(warehouse, SALARY_HISTORY),
        [("it-jobs", "us", 1, 0, 2.0, 1.0, 3.0)],
    )
    assert warehouse[SKILL_HISTORY].read().count() == 2


def test_daily_run_validates_arguments_and_schemas_before_writing(warehouse, pages):
    warehouse[DEMAND_HISTORY.without("new_postings_today")].create()
    files_before = list_files(warehouse.root)
    with pytest.raises(FileNotFoundError):
        run_daily(warehouse, pages + ".missing", day(), Rules())
    with pytest.raises(TypeError, match="run date"):
        run_daily(warehouse, pages, "today", Rules())
    with pytest.raises(TypeError, match="model"):
        run_daily(warehouse, pages, day(), Rules(), model=print)
    with pytest.raises(SchemaMismatchError, match="migrate"):
        run_daily(warehouse, pages, day(), Rules())
    assert list_files(warehouse.root) == files_before


def test_migration_creates_core_tables_and_adds_columns_idempotently(warehouse):
    populate_table(
        warehouse, SILVER.without("skills_source", "role_type"), [posting("a")]
    )
    assert migrate(warehouse) == {SILVER.name: ["skills_source", "role_type"]}
    files_before = list_files(warehouse.root)
    assert migrate(warehouse) == {} and list_files(warehouse.root) == files_before
    assert all(warehouse[spec].version for spec in CORE_TABLES)
    assert_same_rows(
        warehouse[SILVER].read().select("job_id", "role_type"), [("a", None)]
    )


@pytest.mark.parametrize("days", [1, 3, 40])
def test_jdbc_import_reads_all_rows_across_date_partitions(
    spark, warehouse, monkeypatch, days
):
    def fake_jdbc(reader, url, table, predicates=None, properties=None):
        """Simulate a JDBC read by running the same SQL on a temp view, once per predicate."""
        return union_all(
            spark.sql(f"SELECT * FROM {table} WHERE {predicate}")
            for predicate in predicates or ["true"]
        )

    rows = [(day(offset), "it-jobs", "us", offset) for offset in range(days)]
    ddl = "SNAPSHOT_DATE date, CATEGORY string, COUNTRY string, TOTAL_POSTINGS int"
    create_df_from_tuples(spark, ddl, rows).createOrReplaceTempView("old_demand")
    monkeypatch.setattr(DataFrameReader, "jdbc", fake_jdbc)

    assert read_jdbc(spark, "jdbc:unused", "old_demand", DEMAND_HISTORY).count() == days
    import_table(warehouse, DEMAND_HISTORY, "jdbc:unused", "old_demand")
    assert_same_rows(
        warehouse[DEMAND_HISTORY].read(), [(*row, None, None) for row in rows]
    )

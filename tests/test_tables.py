"""Tests for warehouse tables and the sinks that write to them."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.builders import day, list_files, create_df_from_tuples, write_parquet_file
from tests.comparison import assert_same_rows
from tests.plans import rows_scanned
from vacancymill.operators.keys import KeyViolationError, SchemaMismatchError
from vacancymill.schemas import TableSpec
from vacancymill.sources import files, sinks
from vacancymill.sources.tables import ConcurrentModificationError, Table
from vacancymill.sources.warehouse import Warehouse

NOTES_SPEC = TableSpec(
    "notes", "id string, noted date, text string", key=("id",), dated_by="noted"
)
EXISTING_ROWS = [("a", day(0), "one"), ("b", day(0), "two"), ("c", day(1), "three")]


@pytest.fixture
def notes(spark):
    return lambda *rows: create_df_from_tuples(spark, NOTES_SPEC.ddl, rows)


@pytest.fixture
def table(warehouse, notes):
    sinks.insert(warehouse[NOTES_SPEC], notes(*EXISTING_ROWS))
    return warehouse[NOTES_SPEC]


def test_create_is_idempotent_and_table_starts_empty(warehouse):
    table = warehouse[NOTES_SPEC]
    assert (table.create(), table.create()) == (True, False)
    assert table.read().dtypes == list(NOTES_SPEC.types.items())
    assert table.read().count() == 0


@pytest.mark.parametrize(
    "rows",
    [
        [(None, day(2), "null key")],
        [("d", None, "no date")],
        [("d", day(2), "twice"), ("d", day(3), "twice")],
        [("d", day(2), "fine"), ("a", day(2), "stored already")],
    ],
)
def test_insert_rejects_entire_batch_on_key_violation(table, notes, rows):
    with pytest.raises(KeyViolationError):
        sinks.insert(table, notes(*rows))
    assert_same_rows(table.read(), EXISTING_ROWS)


def test_schema_mismatch_fails_before_writing(table, notes):
    files_before = list_files(table.path)
    with pytest.raises(
        SchemaMismatchError, match="id should be string but is int; text .* missing"
    ):
        table.write(notes().withColumn("id", F.lit(1)).drop("text"))
    assert list_files(table.path) == files_before


def test_insert_if_absent_keeps_first_write(table, notes):
    incoming_df = notes(
        ("a", day(-9), "earlier"), ("d", day(3), "later"), ("d", day(2), None)
    )
    assert sinks.insert_if_absent(table, incoming_df, ["noted"]).row_count == 1
    version = table.version
    assert sinks.insert_if_absent(table, incoming_df, ["noted"]).row_count == 0
    assert table.version == version
    assert_same_rows(table.read(), [*EXISTING_ROWS, ("d", day(2), None)])


def test_replace_days_overwrites_or_clears_only_given_dates(table, notes):
    sinks.replace_days(table, notes(("z", day(0), "new")), [day(0)])
    assert_same_rows(table.read(), [("z", day(0), "new"), EXISTING_ROWS[2]])
    sinks.replace_days(table, notes(), [day(0)])
    assert_same_rows(table.read(), [EXISTING_ROWS[2]])
    with pytest.raises(ValueError, match="outside the given days"):
        sinks.replace_days(table, notes(("z", day(1), "stray")), [day(0)])


def test_update_rewrites_only_affected_dates(spark, table):
    sinks.update_by_key(
        table,
        create_df_from_tuples(
            spark, "id string, text string", [("a", None), ("x", "?")]
        ),
    )
    assert_same_rows(table.read(), [("a", day(0), None), *EXISTING_ROWS[1:]])
    assert spark.read.parquet(table.folders()[-1]).count() == 2


def test_update_with_duplicate_keys_fails_and_leaves_table_unchanged(spark, table):
    with pytest.raises(Exception, match="more than one update"):
        sinks.update_by_key(
            table,
            create_df_from_tuples(
                spark, "id string, text string", [("a", "x"), ("a", "y")]
            ),
        )
    assert_same_rows(table.read(), EXISTING_ROWS)


def test_upsert_replaces_row_when_date_changes(table, notes):
    changes = [("a", day(1), "moved"), ("d", day(0), "new")]
    for _ in range(2):
        sinks.upsert(table, notes(*changes))
        assert_same_rows(table.read(), [*changes, *EXISTING_ROWS[1:]])


def test_reads_are_snapshot_isolated_and_ignore_uncommitted_writes(table, notes):
    snapshot_df = table.read()
    batch = table.write(notes(("d", day(0), "new")))
    assert_same_rows(table.read(), EXISTING_ROWS)
    table.publish(batch, replacing=[day(0), day(1)])
    assert_same_rows(snapshot_df, EXISTING_ROWS)
    assert table.read().count() == 1


def test_rewrite_fails_on_concurrent_modification(table, notes):
    rewritten_batch = table.write(table.read([day(0)]))
    sinks.insert(table, notes(("d", day(0), "meanwhile")))
    with pytest.raises(ConcurrentModificationError):
        table.publish(rewritten_batch, replacing=[day(0)])
    assert table.read().count() == 4


def test_scratch_warehouse_does_not_modify_original(spark, warehouse, table, notes):
    sinks.replace_days(table, notes(("z", day(1), "new")), [day(1)])
    scratch_table = Warehouse.scratch(spark, warehouse.root).existing(NOTES_SPEC)
    sinks.replace_days(scratch_table, notes(), [day(0)])
    assert_same_rows(scratch_table.read(), [("z", day(1), "new")])
    assert table.read().count() == 3


def test_missing_input_table_raises_error(warehouse):
    with pytest.raises(FileNotFoundError):
        warehouse.existing(NOTES_SPEC)


def test_read_by_date_prunes_unrelated_batches(table, notes):
    latest_batch = sinks.insert(table, notes(("d", day(5), "late")))
    assert set(table.read([day(5)]).inputFiles()) == set(latest_batch.rows.inputFiles())
    assert table.read([]).count() == table.read([day(4)]).count() == 0


def test_compaction_merges_folders_and_preserves_rows(table, notes):
    sinks.insert(table, notes(("d", day(0), "four")))
    before_df, appends = table.read(), table.appends()
    sinks.compact(table)
    assert len(table.folders()) == 1 and table.appends() == appends
    assert_same_rows(table.read(), before_df)


def test_adopted_data_is_read_in_place_and_not_modified(spark, notes, tmp_path):
    rows = [dict(zip(NOTES_SPEC.columns, row, strict=True)) for row in EXISTING_ROWS]
    source_path = write_parquet_file(
        tmp_path / "an export" / "notes.parquet", NOTES_SPEC, rows
    )
    original_bytes = Path(source_path).read_bytes()

    sinks.replace_days(
        Table(spark, NOTES_SPEC, str(tmp_path / "copy"), source_path), notes(), [day(0)]
    )
    assert_same_rows(
        Table(spark, NOTES_SPEC, str(tmp_path / "copy")).read(), EXISTING_ROWS[2:]
    )
    assert Path(source_path).read_bytes() == original_bytes


def test_compacted_table_scans_only_requested_rows(spark, notes, tmp_path):
    rows = [{"id": str(n), "noted": day(n % 10)} for n in range(100)]
    source_path = write_parquet_file(tmp_path / "notes.parquet", NOTES_SPEC, rows)
    table = Table(spark, NOTES_SPEC, str(tmp_path / "table"), source_path)
    sinks.insert(table, notes(("new", day(3), None)))
    sinks.compact(table)
    assert (rows_scanned(table.read()), rows_scanned(table.read([day(3)]))) == (101, 11)
    sinks.replace_days(table, notes(), [day(0)])
    assert rows_scanned(table.read()) == 91 and table.last_day() == day(9)


def test_replace_days_preserves_adopted_rows_with_null_date(spark, notes, tmp_path):
    rows = [{"id": "a"}, {"id": "b", "noted": day()}]
    source_path = write_parquet_file(tmp_path / "notes.parquet", NOTES_SPEC, rows)
    table = Table(spark, NOTES_SPEC, str(tmp_path / "table"), source_path)
    sinks.replace_days(table, notes(), [day()])
    assert_same_rows(table.read(), [("a", None, None)])
    assert table.last_day() is None


def test_old_schema_requires_migration_and_added_columns_are_null(warehouse, notes):
    sinks.insert(warehouse[NOTES_SPEC.without("text")], notes(EXISTING_ROWS[0]))
    table = warehouse[NOTES_SPEC]
    with pytest.raises(SchemaMismatchError, match="migrate"):
        table.read()
    assert (table.add_missing_columns(), table.add_missing_columns()) == (["text"], [])
    sinks.insert(table, notes(EXISTING_ROWS[1]))
    assert_same_rows(table.read(), [("a", day(0), None), EXISTING_ROWS[1]])


def test_version_file_cannot_be_overwritten(spark, tmp_path):
    path = str(tmp_path / "1.json")
    files.create_text_file_atomically(spark, path, "first")
    with pytest.raises(FileExistsError):
        files.create_text_file_atomically(spark, path, "second")
    assert files.read_text(spark, path) == "first"

"""Test data builders. Tests override the relevant fields and use defaults for the rest."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession

from vacancymill.schemas import TableSpec
from vacancymill.sources.tables import Table
from vacancymill.sources.warehouse import Warehouse

DAY = date(2026, 4, 10)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def day(offset: int = 0) -> date:
    return DAY + timedelta(offset)


def at(days: float = 0, **more: float) -> datetime:
    """Return a timestamp offset from noon on ``DAY``."""
    return datetime(DAY.year, DAY.month, DAY.day, 12) + timedelta(days, **more)


def posting(job_id: str | None, **values: object) -> dict:
    """Build a posting row valid for bronze, silver and, given ``arrival_seq``, the flat feed."""
    return {
        "job_id": job_id,
        "title": "Engineer",
        "description": "Python and SQL",
        "category": "it-jobs",
        "country": "us",
        "ingested_at": at(),
        "transformed_at": at(),
    } | values


def make_search_result(job_id: object, **values: object) -> dict:
    """Build a valid result entry for a search page."""
    return {
        "id": job_id,
        "title": "Engineer",
        "description": "Python and SQL",
        "salary_is_predicted": "0",
        "created": "2026-04-01T08:00:00Z",
        "category": {"tag": "it-jobs"},
    } | values


def page(fetch_id: int, *results: object, **values: object) -> dict:
    return {
        "fetch_id": fetch_id,
        "fetched_at": at(),
        "country": "us",
        "category": "it-jobs",
        "page_no": 1,
        "http_status": 200,
        "body": json.dumps({"results": results}),
    } | values


def call(
    call_id: int, job_id: str, task: str, reply: str | None = None, **values: object
) -> dict:
    return {
        "call_id": call_id,
        "job_id": job_id,
        "task": task,
        "called_at": at(),
        "http_status": 200,
        "reply": reply,
    } | values


def _to_arrow_table(spec: TableSpec, rows: Iterable[Mapping]) -> pa.Table:
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in spec.types.items()}
    )
    return pa.Table.from_pylist(list(rows), schema)


def create_df(
    spark: SparkSession, spec: TableSpec, rows: Iterable[Mapping]
) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(spec, rows), spec.ddl)


def create_df_from_tuples(
    spark: SparkSession, ddl: str, rows: Iterable[tuple]
) -> DataFrame:
    spec = TableSpec("ad_hoc", ddl, key=())
    return create_df(
        spark, spec, (dict(zip(spec.columns, row, strict=True)) for row in rows)
    )


def evaluate_expression(
    spark: SparkSession, expression: Column, ddl: str, rows: Iterable[tuple]
) -> list:
    """Evaluate ``expression`` for each row and return the results in input order."""
    return [
        row[0]
        for row in create_df_from_tuples(spark, ddl, rows).select(expression).collect()
    ]


def populate_table(
    warehouse: Warehouse, spec: TableSpec, rows: Iterable[Mapping]
) -> Table:
    table = warehouse[spec]
    table.publish(table.write(create_df(warehouse.spark, spec, rows)))
    return table


def write_parquet_file(path: Path, spec: TableSpec, rows: Iterable[Mapping]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(spec, rows), path)
    return str(path)


def write_export(
    output_dir: Path, tables: Mapping[TableSpec, Iterable[Mapping]]
) -> str:
    for spec, rows in tables.items():
        write_parquet_file(output_dir / f"{spec.name}.parquet", spec, rows)
    return str(output_dir)


def collect_by_job_id(df: DataFrame, *columns: str) -> dict:
    """Map each ``job_id`` to its column value, or to a tuple if multiple columns are given."""
    rows = df.select("job_id", *columns).collect()
    result = {row[0]: row[1] if len(columns) == 1 else row[1:] for row in rows}
    assert len(result) == len(rows), "an id occurs twice"
    return result


def list_files(directory: str) -> set[Path]:
    return set(Path(directory).rglob("*"))

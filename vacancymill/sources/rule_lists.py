"""Loads rule lists from a folder of tables, falling back to the default for any missing list."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Row, SparkSession

from vacancymill.operators.staging import run_concurrently
from vacancymill.rules import (
    DEFAULT_ALIASES,
    DEFAULT_ROLES,
    DEFAULT_TERMS,
    Role,
    Rules,
    Term,
)
from vacancymill.schemas import ROLE_TYPES, SKILL_ALIASES, SKILL_TERMS, TableSpec
from vacancymill.sources import files
from vacancymill.sources.warehouse import get_export_path

# Rule lists are inlined as literals in the query plan. A larger vocabulary should be treated as
# data rather than configuration, using ``operators.phrases``.
MAX_RULES = 10_000


def _read_rule_list(
    spark: SparkSession, folder: str, spec: TableSpec
) -> list[Row] | None:
    path = get_export_path(folder, spec)
    if not files.exists(spark, path):
        return None
    rows = spark.read.schema(spec.ddl).parquet(path).take(MAX_RULES + 1)
    if len(rows) > MAX_RULES:
        raise ValueError(f"{path} has more than {MAX_RULES} rules")
    return rows


def load_terms(spark: SparkSession, folder: str) -> tuple[Term, ...]:
    rows = _read_rule_list(spark, folder, SKILL_TERMS)
    if rows is None:
        return DEFAULT_TERMS
    rows.sort(key=lambda row: (row.term_order, row.term))
    return tuple(Term(row.term, row.case_sensitive) for row in rows)


def load_aliases(spark: SparkSession, folder: str) -> dict[str, str]:
    rows = _read_rule_list(spark, folder, SKILL_ALIASES)
    return dict(DEFAULT_ALIASES if rows is None else sorted(rows))


def load_roles(spark: SparkSession, folder: str) -> tuple[Role, ...]:
    rows = _read_rule_list(spark, folder, ROLE_TYPES)
    return DEFAULT_ROLES if rows is None else tuple(Role(*row) for row in sorted(rows))


def load_rules(spark: SparkSession, folder: str) -> Rules:
    loaders = (load_terms, load_aliases, load_roles)
    return Rules(
        *run_concurrently(spark, *(partial(load, spark, folder) for load in loaders))
    )

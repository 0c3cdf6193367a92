"""Schema and primary key validation for table writes."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacancymill.schemas import TableSpec

_MAX_ERROR_EXAMPLES = 3


class SchemaMismatchError(ValueError):
    """Raised when a DataFrame or stored table does not match the declared schema."""


class KeyViolationError(ValueError):
    """Raised when a write would introduce a null or duplicate primary key."""


def any_null(columns: Sequence[str]) -> Column:
    return reduce(operator.or_, map(F.isnull, columns))


def enforce_schema(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Validate and select the declared columns in order, without casting or filling defaults."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{name} should be {expected_type} but is {actual_types.get(name, 'missing')}"
        for name, expected_type in spec.types.items()
        if actual_types.get(name) != expected_type
    ]
    if mismatches:
        raise SchemaMismatchError(f"{spec.name}: {'; '.join(mismatches)}")
    return df.selectExpr(*spec.columns)


def find_key_violations(
    df: DataFrame, key_columns: Sequence[str], stored: DataFrame | None = None
) -> DataFrame:
    """Return one row per key in ``df`` that is null, duplicated or already in ``stored``."""
    existing_keys_df = (df.limit(0) if stored is None else stored).select(
        *key_columns, F.lit(True).alias("taken")
    )
    has_null_key = any_null(key_columns)
    return (
        df.groupBy(*key_columns)
        .agg(F.count("*").alias("row_count"))
        .join(existing_keys_df, list(key_columns), "left")
        .select(
            *key_columns,
            "row_count",
            has_null_key.alias("null_key"),
            (~has_null_key & (F.col("row_count") > 1)).alias("repeated_key"),
            F.isnotnull("taken").alias("already_stored"),
        )
        .where("null_key OR repeated_key OR already_stored")
    )


def validate_keys(
    df: DataFrame, spec: TableSpec, stored: DataFrame | None = None
) -> None:
    """Raise :class:`KeyViolationError` if :func:`find_key_violations` returns any rows."""
    violations = find_key_violations(df, spec.key, stored).take(_MAX_ERROR_EXAMPLES)
    if violations:
        raise KeyViolationError(
            f"{spec.name}: {[violation.asDict() for violation in violations]}"
        )

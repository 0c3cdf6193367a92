"""Shared helpers for building column expressions."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping
from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def collection_literal(value: list | dict, data_type: str) -> Column:
    """Build an array or map literal as a single expression, regardless of its size."""
    return F.from_json(F.lit(json.dumps(value)), F.lit(data_type))


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    Spark otherwise re-evaluates an expression at each reference in a lambda or conditional branch.
    """
    return F.get(F.transform(F.array(value), func), 0)


def utc_now() -> datetime:
    """Return the current time as a naive UTC datetime, matching all stored timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_literal(moment: datetime) -> Column:
    """Return ``moment`` as a UTC ``timestamp_ntz``, regardless of session or system time zone."""
    if moment.tzinfo:
        moment = moment.astimezone(UTC).replace(tzinfo=None)
    return F.lit(moment.isoformat()).cast("timestamp_ntz")


def date_literal(day: date | None) -> Column:
    return F.lit(day and day.isoformat()).cast("date")

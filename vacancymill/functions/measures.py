"""Metric expressions shared by snapshots and reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vacancymill.functions.base import ColumnOrName


def salary_midpoint() -> Column:
    """Return the midpoint of a posting's salary range, or null if either bound is null."""
    return (F.col("salary_min") + F.col("salary_max")) / 2


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``(numerator / denominator) * 100`` unrounded, or 0 if the denominator is 0."""
    return F.coalesce(F.try_divide(numerator, denominator) * 100, F.lit(0.0))


def coalesce_zero(count: ColumnOrName) -> Column:
    """Replace a null count with 0."""
    return F.coalesce(count, F.lit(0))

"""Filter predicates shared across jobs."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from vacancymill.functions.base import date_literal
from vacancymill.rules import Role


def ingested_on(ingestion_date: date | None) -> Column:
    """Match bronze rows ingested on ``ingestion_date``."""
    return F.to_date("ingested_at") == date_literal(ingestion_date)


def has_salary() -> Column:
    """Match postings with both salary bounds."""
    return F.isnotnull("salary_min") & F.isnotnull("salary_max")


def has_skills() -> Column:
    """Match postings with a non-empty skills array."""
    return F.array_size("skills") >= 1


def has_tech_role(roles: Sequence[Role]) -> Column:
    """Match postings in tech roles, which are the roles included in skill statistics."""
    return F.col("role_type").isin([role.label for role in roles if role.is_tech])


def has_model_skills() -> Column:
    """Match postings whose skills were extracted by the model rather than by keyword matching."""
    return F.col("skills_source") == "llm"


def awaits_skills() -> Column:
    """Match postings that predate ``skills_source``. Keyword-tagged postings are not pending."""
    return F.isnull("skills_source")


def awaits_role() -> Column:
    """Match unclassified postings. Postings labeled ``other`` are not reclassified."""
    return F.isnull("role_type")


def in_segment(**filters: str | None) -> Column:
    """Match rows whose columns equal the given values, ignoring filters set to ``None``."""
    conditions = (
        F.col(name) == value for name, value in filters.items() if value is not None
    )
    return reduce(operator.and_, conditions, F.lit(True))

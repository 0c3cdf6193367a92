"""Registry of queries that need only a SparkSession and a data directory, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from vacancymill.learning import queries as learning
from vacancymill.plans import queries as jobs
from vacancymill.plans import steps
from vacancymill.reports import queries as reports
from vacancymill.streaming import queries as streams

Query = Callable[..., DataFrame]


def _is_query(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    signature = inspect.signature(member)
    has_query_params = list(signature.parameters)[:2] == ["spark", "sf_dir"]
    return has_query_params and signature.return_annotation == "DataFrame"


QUERIES: dict[str, Query] = {
    name: query
    for module in (jobs, steps, reports, learning, streams)
    for name, query in inspect.getmembers(module, _is_query)
}

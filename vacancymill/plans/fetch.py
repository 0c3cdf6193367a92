"""Fetch search pages for every country and category and write them to the landing zone."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacancymill.functions.base import collection_literal
from vacancymill.operators.keys import enforce_schema
from vacancymill.operators.staging import write_with_metrics
from vacancymill.schemas import SEARCH_PAGES
from vacancymill.sources.pages import parse_page_results, read_pages
from vacancymill.sources.search import Fetcher

_GRID_CELL_KEYS = ["fetch_date", "country", "category"]


class FetchError(RuntimeError):
    """Raised in strict mode when a search request does not return HTTP 200."""


@dataclass(frozen=True)
class SearchGrid:
    """Country and category pairs to search. Deduplication keeps the earliest cell's posting."""

    countries: Sequence[str] = ("us", "ca")
    categories: Sequence[str] = (
        "it-jobs",
        "accounting-finance-jobs",
        "engineering-jobs",
    )
    results_per_page: int = 50

    def __post_init__(self) -> None:
        if not (self.countries and self.categories and self.results_per_page > 0):
            raise ValueError(
                "the grid needs a country, a category and a positive page size"
            )

    def requests(self, fetch_dates: DataFrame) -> DataFrame:
        """Build one request per grid cell and ``fetch_date``."""
        cells = [
            {"cell_no": index, "country": country, "category": category}
            for index, (country, category) in enumerate(
                product(self.countries, self.categories)
            )
        ]
        return fetch_dates.select(
            "fetch_date",
            F.inline(
                collection_literal(
                    cells, "array<struct<cell_no:int,country:string,category:string>>"
                )
            ),
            F.lit(self.results_per_page).alias("results_per_page"),
        )


def land_pages(
    requests: DataFrame, fetcher: Fetcher, landing_path: str, strict: bool = False
) -> DataFrame:
    """Write raw responses to a new subdirectory of ``landing_path`` and read them back.

    With ``strict``, any non-200 response raises :class:`FetchError`. The written responses are
    retained because they cannot be fetched again later.
    """
    output_path = f"{landing_path.rstrip('/')}/fetch-{uuid4().hex}"
    metrics = write_with_metrics(
        enforce_schema(fetcher(requests), SEARCH_PAGES),
        output_path,
        failures=F.expr("count_if(http_status IS DISTINCT FROM 200)"),
    )
    if strict and metrics["failures"]:
        raise FetchError(
            f"{metrics['failures']} of {metrics['row_count']} requests failed"
        )
    return read_pages(requests.sparkSession, output_path)


def build_fetch_report(requests: DataFrame, pages: DataFrame) -> DataFrame:
    """Summarize each request. It is ``complete`` if page 1 is present and every page parses."""
    page_stats = (
        pages.withColumns(
            {
                "fetch_date": F.to_date("fetched_at"),
                "size": F.array_size(parse_page_results()),
            }
        )
        .groupBy(_GRID_CELL_KEYS)
        .agg(
            F.count("*").alias("pages"),
            F.count_if(F.isnull("size")).alias("failed_pages"),
            F.sum("size").alias("results"),
            F.expr("bool_or(page_no = 1) AND bool_and(size IS NOT NULL)").alias(
                "complete"
            ),
        )
    )
    defaults = {"pages": 0, "failed_pages": 0, "results": 0, "complete": False}
    return (
        requests.select(_GRID_CELL_KEYS)
        .join(page_stats, _GRID_CELL_KEYS, "left")
        .fillna(defaults)
    )

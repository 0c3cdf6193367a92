"""Fetchers that retrieve result pages from the job search service.

A fetcher takes a DataFrame of requests, with the columns ``fetch_date``, ``cell_no``, ``country``,
``category`` and ``results_per_page``, and returns the raw responses as ``search_pages`` rows.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime
from typing import NamedTuple
from urllib.error import HTTPError
from urllib.parse import quote, urlencode
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacancymill.functions.base import timestamp_literal, utc_now
from vacancymill.operators.workers import register_module_by_value
from vacancymill.schemas import SEARCH_PAGES

register_module_by_value(__name__)

Fetcher = Callable[[DataFrame], DataFrame]

_IDS_PER_SECOND = 10**9
_REPLY_DDL = "cell_no int, country string, category string, page_no int, http_status int, body string"
_REPLY_SCHEMA = pa.schema(
    {
        "cell_no": pa.int32(),
        "country": pa.string(),
        "category": pa.string(),
        "page_no": pa.int32(),
        "http_status": pa.int32(),
        "body": pa.string(),
    }
)


class PageRequest(NamedTuple):
    country: str
    category: str
    page_no: int
    results_per_page: int


PageGetter = Callable[[PageRequest], tuple[int | None, str | None]]


@dataclass(frozen=True)
class HttpSearch:
    """Fetches one page of search results over HTTP.

    ``url`` is a template with ``{country}`` and ``{page}`` placeholders. ``credentials`` are sent
    as query parameters and never appear in stored rows or query plans.
    """

    url: str
    credentials: Mapping[str, str] = field(default_factory=dict, repr=False)
    timeout_s: float = 30.0
    open_url: Callable = urlopen

    def __call__(self, request: PageRequest) -> tuple[int, str]:
        url = self.url.format(
            country=quote(request.country, safe=""), page=request.page_no
        )
        params = {
            "category": request.category,
            "results_per_page": request.results_per_page,
        }
        query = urlencode({**self.credentials, **params})
        try:
            response = self.open_url(
                f"{url}{'&' if '?' in url else '?'}{query}", timeout=self.timeout_s
            )
        except HTTPError as error:
            response = error
        with response:
            return response.status, response.read().decode(errors="replace")


def _is_full_page(body: str | None, results_per_page: int) -> bool:
    try:
        return len(json.loads(body)["results"]) >= results_per_page
    except (KeyError, TypeError, ValueError):
        return False


def _fetch_pages(
    cell: dict, get_page: PageGetter, pages_per_cell: int
) -> Iterator[dict]:
    for page_no in range(1, pages_per_cell + 1):
        request = PageRequest(
            cell["country"], cell["category"], page_no, cell["results_per_page"]
        )
        try:
            status, body = get_page(request)
        except OSError:
            status, body = None, None
        yield cell | {"page_no": page_no, "http_status": status, "body": body}
        if status != 200 or not _is_full_page(body, request.results_per_page):
            return


def create_live_fetcher(
    get_page: PageGetter,
    pages_per_cell: int = 1,
    num_partitions: int | None = None,
    clock: Callable[[], datetime] = utc_now,
) -> Fetcher:
    """Create a fetcher that paginates each grid cell on the executors until a page is not full.

    A connection failure is recorded as a page with a null status. All pages of a run share one
    timestamp and their ids follow search grid order, so the first occurrence of a duplicate posting
    is deterministic and does not depend on executor timing.
    """

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for cell in batch.to_pylist():
                for page in _fetch_pages(cell, get_page, pages_per_cell):
                    yield pa.RecordBatch.from_pylist([page], _REPLY_SCHEMA)

    def fetch(requests_df: DataFrame) -> DataFrame:
        now = clock()
        base_id = int(now.replace(tzinfo=UTC).timestamp() * _IDS_PER_SECOND)
        id_offset = F.col("cell_no").cast("bigint") * pages_per_cell + F.col("page_no")
        return (
            requests_df.repartition(
                num_partitions
                or requests_df.sparkSession.sparkContext.defaultParallelism
            )
            .mapInArrow(fetch_partition, _REPLY_DDL)
            .withColumns(
                {"fetch_id": id_offset + base_id, "fetched_at": timestamp_literal(now)}
            )
            .select(SEARCH_PAGES.columns)
        )

    return fetch


def create_replay_fetcher(pages_df: DataFrame) -> Fetcher:
    """Create a fetcher that replays recorded pages by request date, country and category."""

    def fetch(requests_df: DataFrame) -> DataFrame:
        return (
            pages_df.withColumn("fetch_date", F.to_date("fetched_at"))
            .join(requests_df, ["fetch_date", "country", "category"], "left_semi")
            .select(SEARCH_PAGES.columns)
            .dropDuplicates(["fetch_id"])
        )

    return fetch

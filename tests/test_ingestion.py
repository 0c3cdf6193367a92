"""Tests for fetching raw pages from the search API, parsing them and loading bronze."""

from __future__ import annotations

import io
import json
from email.message import Message
from urllib.error import HTTPError

import pytest

from tests.builders import (
    make_search_result,
    at,
    collect_by_job_id,
    day,
    create_df,
    page,
    posting,
    populate_table,
    create_df_from_tuples,
)
from tests.comparison import assert_same_rows
from tests.faults import crash_on_publish
from vacancymill.operators.keys import SchemaMismatchError
from vacancymill.plans.bronze import (
    InvalidPageError,
    validate_load,
    ingest_feed,
    ingest_pages,
)
from vacancymill.plans.fetch import (
    FetchError,
    SearchGrid,
    build_fetch_report,
    land_pages,
)
from vacancymill.schemas import (
    ARRIVALS,
    BRONZE,
    REJECTED_ARRIVALS,
    REJECTED_POSTINGS,
    SEARCH_PAGES,
)
from vacancymill.sources.pages import (
    REQUIRED_KEYS,
    parse_pages,
    read_pages,
    get_rejected_postings,
    get_valid_postings,
)
from vacancymill.sources.search import HttpSearch, PageRequest, create_live_fetcher


def parsed(spark, *pages):
    return parse_pages(create_df(spark, SEARCH_PAGES, pages))


def build_todays_requests(spark, grid):
    return grid.requests(create_df_from_tuples(spark, "fetch_date date", [(day(),)]))


def test_flattening_postings_respects_json_types(spark):
    elements = [
        make_search_result(
            12345678901234567890123,
            title=None,
            salary_min="5",
            salary_max=1e5,
            location=None,
        ),
        make_search_result(
            "07",
            title=" Café\n",
            salary_min=70_000,
            salary_max=True,
            location={"display_name": "Ash"},
        ),
    ]
    postings_df = get_valid_postings(
        parsed(spark, page(1, *elements, country="ca", category="asked"))
    )
    assert_same_rows(
        postings_df.select(
            "position",
            "job_id",
            "title",
            "location",
            "salary_min",
            "salary_max",
            "country",
            "category",
        ),
        [
            (0, "12345678901234567890123", None, None, None, 1e5, "ca", "it-jobs"),
            (1, "07", " Café\n", "Ash", 7e4, None, "ca", "it-jobs"),
        ],
    )


def test_invalid_elements_are_rejected_with_reason_and_raw_text(spark):
    wrong_case = {
        key.title() if key == "title" else key: value
        for key, value in make_search_result(1).items()
    }
    elements = [
        None,
        "text",
        wrong_case,
        make_search_result(2, category="it-jobs"),
        make_search_result(None),
        make_search_result(3),
    ]
    rejected_rows = (
        get_rejected_postings(parsed(spark, page(1, *elements)))
        .orderBy("position")
        .collect()
    )
    assert [(row.reason, row.missing) for row in rejected_rows] == [
        ("missing_fields", list(REQUIRED_KEYS)),
        ("missing_fields", list(REQUIRED_KEYS)),
        ("missing_fields", ["title"]),
        ("missing_fields", ["category.tag"]),
        ("null_id", []),
    ]
    assert [json.loads(row.raw) for row in rejected_rows] == elements[:5]


def test_bad_body_or_status_rejects_entire_page(spark):
    # Deliberately malformed response bodies.
    valid_body = page(0, make_search_result(1))["body"]
    bodies = [
        None,
        "",
        "<html>",
        valid_body[:-1],
        valid_body + "]",
        valid_body + " x",
        f"{valid_body},{valid_body}",
        f"[{valid_body}]",
    ]
    bodies += [
        '{"results": null}',
        '{"results": {}}',
        '{"results": "[]"}',
        '{"Results": []}',
    ]
    pages = [page(fetch_id, body=body) for fetch_id, body in enumerate(bodies)]
    pages += [
        page(98, make_search_result(1), http_status=None),
        page(99, make_search_result(1), http_status=429),
        page(100),
    ]

    parsed_df = parsed(spark, *pages)
    assert get_valid_postings(parsed_df).count() == 0
    assert_same_rows(
        get_rejected_postings(parsed_df).select(
            "fetch_id", "position", "reason", "raw"
        ),
        [(fetch_id, -1, "bad_body", body) for fetch_id, body in enumerate(bodies)]
        + [(fetch_id, -1, "bad_status", valid_body) for fetch_id in (98, 99)],
    )


def test_ingestion_keeps_earliest_record_and_never_updates_existing_rows(
    spark, warehouse
):
    bronze_table = populate_table(
        warehouse, BRONZE, [posting("1", title="stored", ingested_at=at(9))]
    )
    pages = [
        page(
            5,
            make_search_result(1, title="older"),
            make_search_result(7, title=None),
            make_search_result("7", title="second"),
        ),
        page(
            6,
            make_search_result(7, title="later page"),
            make_search_result("07", title="another id"),
        ),
        page(2, make_search_result(7, title="later day"), fetched_at=at(1)),
    ]
    loads = [
        ingest_pages(warehouse, create_df(spark, SEARCH_PAGES, pages * 2))
        for _ in range(2)
    ]
    assert [load.appended.row_count for load in loads] == [2, 0]
    assert collect_by_job_id(bronze_table.read(), "title") == {
        "1": "stored",
        "7": None,
        "07": "another id",
    }


@pytest.mark.parametrize(
    "failing", [BRONZE, REJECTED_POSTINGS], ids=lambda spec: spec.name
)
def test_rerun_after_crash_does_not_lose_or_duplicate_rows(spark, warehouse, failing):
    pages_df = create_df(
        spark,
        SEARCH_PAGES,
        [page(1, make_search_result(1), None, make_search_result(2))],
    )
    with crash_on_publish(failing):
        ingest_pages(warehouse, pages_df)
    ingest_pages(warehouse, pages_df)
    assert collect_by_job_id(warehouse[BRONZE].read(), "country") == {
        "1": "us",
        "2": "us",
    }
    assert warehouse[REJECTED_POSTINGS].read().count() == 1


def test_strict_ingestion_loads_only_pages_before_first_invalid_page(spark, warehouse):
    pages = [
        page(9, make_search_result("earlier day"), fetched_at=at(-1)),
        page(1, make_search_result("earlier id")),
        page(2, make_search_result("same page"), make_search_result(None)),
        page(3, make_search_result("later")),
    ]
    with pytest.raises(InvalidPageError, match="page 2, position 1: null_id"):
        ingest_pages(warehouse, create_df(spark, SEARCH_PAGES, pages), strict=True)
    assert set(collect_by_job_id(warehouse[BRONZE].read(), "title")) == {
        "earlier day",
        "earlier id",
    }


def test_feed_rows_with_null_id_are_quarantined_once(spark, warehouse):
    feed_df = create_df(
        spark, ARRIVALS, [posting(None, arrival_seq=1), posting("a", arrival_seq=2)] * 2
    )
    for _ in range(2):
        ingest_feed(warehouse, feed_df)
    assert collect_by_job_id(warehouse[REJECTED_ARRIVALS].read(), "arrival_seq") == {
        None: 1
    }
    assert set(collect_by_job_id(warehouse[BRONZE].read(), "title")) == {"a"}


def test_validate_load_raises_on_schema_mismatch(spark):
    bronze_df = create_df(spark, BRONZE, [])
    with pytest.raises(
        SchemaMismatchError, match="job_id should be string but is bigint"
    ):
        validate_load(
            bronze_df.withColumn("job_id", bronze_df.job_id.cast("bigint")), bronze_df
        )


def test_live_fetch_paginates_grid_and_ingestion_keeps_first_occurrence(
    spark, warehouse
):
    duplicate_result = make_search_result("everywhere")

    def get_page(request):
        if request.category == "down":
            raise ConnectionError
        page_size = request.results_per_page if request.page_no == 1 else 3
        return 200, json.dumps({"results": [duplicate_result] * page_size})

    requests_df = build_todays_requests(
        spark, SearchGrid(categories=["it-jobs", "down"])
    )
    landing_path = warehouse.path("landing")
    pages_df = land_pages(
        requests_df,
        create_live_fetcher(get_page, pages_per_cell=5, clock=at),
        landing_path,
    )
    assert_same_rows(
        build_fetch_report(requests_df, pages_df).drop("fetch_date"),
        [(country, "it-jobs", 2, 0, 53, True) for country in ("us", "ca")]
        + [(country, "down", 1, 1, 0, False) for country in ("us", "ca")],
    )
    ingest_pages(warehouse, read_pages(spark, landing_path))
    assert collect_by_job_id(warehouse[BRONZE].read(), "country") == {
        "everywhere": "us"
    }


def test_strict_fetch_raises_but_retains_fetched_pages(spark, tmp_path):
    fetcher = create_live_fetcher(
        lambda request: (200 if request.country == "us" else 401, "{}")
    )
    with pytest.raises(FetchError, match="3 of 6"):
        land_pages(
            build_todays_requests(spark, SearchGrid()),
            fetcher,
            str(tmp_path),
            strict=True,
        )
    assert read_pages(spark, str(tmp_path)).count() == 6


def test_http_search_builds_url_and_returns_http_errors_as_responses():
    def open_url(url, timeout):
        raise HTTPError(url, 401, "", Message(), io.BytesIO(url.encode()))

    # The URL and API key are dummy values.
    search = HttpSearch(
        "https://jobs.invalid/{country}/{page}", {"key": "made up"}, open_url=open_url
    )
    expected_url = (
        "https://jobs.invalid/ca/2?key=made+up&category=it-jobs&results_per_page=50"
    )
    assert search(PageRequest("ca", "it-jobs", 2, 50)) == (401, expected_url)
    assert "made up" not in repr(search)

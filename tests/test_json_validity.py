"""Tests for JSON with duplicate keys or spoofed end markers. All payloads are synthetic."""

from __future__ import annotations

import json

import pytest

from tests.builders import make_search_result, evaluate_expression, create_df, page
from tests.comparison import assert_same_rows
from vacancymill.functions.replies import parse_skill_reply
from vacancymill.schemas import SEARCH_PAGES
from vacancymill.sources.pages import parse_pages

ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"


@pytest.fixture(params=["false", "true"], autouse=True)
def either_setting(spark, request):
    spark.conf.set(ALLOW_DUPLICATE_KEYS_CONF, request.param)
    yield
    spark.conf.unset(ALLOW_DUPLICATE_KEYS_CONF)


def parsed(spark, *bodies: str):
    pages = [page(fetch_id, body=body) for fetch_id, body in enumerate(bodies)]
    return parse_pages(create_df(spark, SEARCH_PAGES, pages)).drop("raw")


def test_duplicate_unknown_key_is_ignored(spark):
    elements = [
        make_search_result(
            1,
            salary_min=1.5,
            salary_max="2",
            location={"display_name": "é\n"},
            company=None,
        ),
        make_search_result(
            "2",
            title=None,
            description='a \\" : quote',
            location=[{"display_name": "x"}],
        ),
        make_search_result(None),
        make_search_result(3, category=[{"tag": "x"}]),
        make_search_result(4, category={"tag": None}),
        {"id": 5},
        None,
        7,
        [make_search_result(8)],
    ]
    baseline_body = json.dumps({"results": [*elements, "QUOTED"]})
    double_encoded = json.dumps(json.dumps(make_search_result(9)))
    duplicate_key_body = baseline_body.replace("{", '{"z": 1, "z": 2, ')
    actual_df, expected_df = (
        parsed(spark, body.replace('"QUOTED"', double_encoded))
        for body in (duplicate_key_body, baseline_body)
    )
    assert_same_rows(actual_df, expected_df)
    assert actual_df.where("reason IS NULL").count() == 3


def test_duplicate_key_resolves_to_last_value(spark):
    body = json.dumps({"results": [make_search_result("last")]}).replace(
        '{"id"', '{"id": "first", "id"'
    )
    assert_same_rows(parsed(spark, body).select("job_id", "reason"), [("last", None)])


def test_invalid_bodies_are_rejected_with_and_without_duplicate_keys(spark):
    suffixes = ['[]},"end of body"', "[]}]", "[]} x", "[]", "[1,]}", "['a']}", "[NaN]}"]
    suffixes += ["{}}", '""}']
    bodies = [
        f'{{{keys}"results": {suffix}'
        for keys in ("", '"z": 1, "z": 2, ')
        for suffix in suffixes
    ]
    bodies += ['[{"z": 1, "z": 2, "results": []}]', json.dumps('{"results": []}')]
    assert_same_rows(
        parsed(spark, *bodies).select("reason"), [("bad_body",)] * len(bodies)
    )


def test_parse_skill_reply_drops_objects_with_duplicate_keys(spark):
    duplicate_key_json = '{"a": 1, "a": 2}'
    cases = {
        f'["SQL", {duplicate_key_json}]': ["SQL"],
        f'[{duplicate_key_json}, 1, "1", null, true, "", "{{}}"]': ["1", "", "{}"],
        f'[{duplicate_key_json}, "a\\":", "\\u00e9"]': ['a":', "é"],
        f"[{duplicate_key_json}]": [],
        f"[{duplicate_key_json}, 'SQL']": None,
        f"[{duplicate_key_json}, NaN]": None,
        f'[{duplicate_key_json}, "SQL",]': None,
    }
    assert evaluate_expression(
        spark, parse_skill_reply(), "reply string", zip(cases)
    ) == [*cases.values()]

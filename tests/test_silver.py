"""Tests for the bronze-to-silver transformation and silver backfills."""

from __future__ import annotations

import pytest

from tests.builders import (
    at,
    collect_by_job_id,
    day,
    evaluate_expression,
    list_files,
    posting,
    populate_table,
)
from tests.comparison import assert_same_rows
from tests.faults import crash_on_publish
from tests.models import (
    SERVER_ERROR_RESPONSE,
    QUOTA_EXHAUSTED_RESPONSE,
    ExecutorLog,
    make_stub_model,
)
from vacancymill.plans.backfills import (
    ROLE_BACKFILL,
    SKILLS_BACKFILL,
    CleanupReport,
    backfill_with_model,
    reclean_stored_skills,
    backfill_new_posting_counts,
)
from vacancymill.plans.enrichment import ROLE_TASK, build_prompt
from vacancymill.plans.reprocess import reprocess
from vacancymill.plans.silver import transform_new_postings
from vacancymill.rules import DEFAULT_ALIASES, DEFAULT_ROLES, Rules
from vacancymill.schemas import (
    BRONZE,
    DEMAND_HISTORY,
    MODEL_FAILURES,
    MODEL_REPLIES,
    SILVER,
)
from vacancymill.sources.model import Model, Quota, ModelResponse

UNPARSEABLE_RESPONSE = ModelResponse(200, "I cannot tell.")
KEYWORD_FALLBACK_RESULT = (["Python", "SQL"], "regex")
ENRICHMENT_COLUMNS = ("skills", "skills_source", "role_type")


def test_applies_expected_fallback_for_each_model_outcome(warehouse):
    responses = {
        ("empty list", "skills"): ModelResponse(200, "[]"),
        ("role fails", "role"): SERVER_ERROR_RESPONSE,
        ("skills fail", "skills"): SERVER_ERROR_RESPONSE,
        ("prose", "skills"): UNPARSEABLE_RESPONSE,
        ("prose", "role"): UNPARSEABLE_RESPONSE,
        ("spent on skills", "skills"): QUOTA_EXHAUSTED_RESPONSE,
        ("spent on role", "role"): QUOTA_EXHAUSTED_RESPONSE,
    }
    expected = {
        "both fine": (["SQL"], "llm", "devops"),
        "empty list": ([], "llm", "devops"),
        "role fails": (["SQL"], "llm", None),
        "skills fail": (*KEYWORD_FALLBACK_RESULT, "devops"),
        "prose": (*KEYWORD_FALLBACK_RESULT, "other"),
        "spent on skills": (*KEYWORD_FALLBACK_RESULT, None),
        "spent on role": (*KEYWORD_FALLBACK_RESULT, None),
    }
    daily_postings = [
        posting(key, ingested_at=at(offset)) for offset, key in enumerate(expected)
    ]
    populate_table(warehouse, BRONZE, daily_postings)
    transform_new_postings(warehouse, Rules(), make_stub_model(responses))
    assert collect_by_job_id(warehouse[SILVER].read(), *ENRICHMENT_COLUMNS) == expected


def test_falls_back_to_keywords_after_quota_exhaustion(warehouse, tmp_path):
    populate_table(
        warehouse,
        BRONZE,
        [posting(job_id, ingested_at=at(-age)) for age, job_id in enumerate("abc")],
    )
    call_log = ExecutorLog(tmp_path)
    model = make_stub_model(
        {("b", "skills"): QUOTA_EXHAUSTED_RESPONSE},
        call_log,
        stop_when_exhausted=True,
        workers=1,
    )
    result = transform_new_postings(warehouse, Rules(), model)
    assert collect_by_job_id(result.rows, "skills_source") == {
        "c": "llm",
        "b": "regex",
        "a": "regex",
    }
    assert call_log.entries() == ["b skills", "c role", "c skills"]


def test_quota_exhaustion_only_affects_same_ingest_day(warehouse):
    arrivals = {"a": at(), "b": at(), "c": at(), "next day": at(1)}
    populate_table(
        warehouse,
        BRONZE,
        [posting(key, ingested_at=ts) for key, ts in arrivals.items()],
    )
    model = make_stub_model(
        {
            ("b", "role"): QUOTA_EXHAUSTED_RESPONSE,
            ("c", "skills"): SERVER_ERROR_RESPONSE,
        }
    )
    result = transform_new_postings(warehouse, Rules(), model)
    expected_roles = {"a": "devops", "b": None, "c": None, "next day": "devops"}
    assert collect_by_job_id(result.rows, "role_type") == expected_roles
    failures_df = warehouse[MODEL_FAILURES].read()
    assert_same_rows(failures_df, [("b", "role", day(), "quota", 429, 1, "regex")])


@pytest.mark.parametrize(("calls", "enriched"), [(40, 20), (9, 4)])
def test_limited_quota_fully_enriches_oldest_postings_first(
    warehouse, tmp_path, calls, enriched
):
    populate_table(
        warehouse,
        BRONZE,
        [posting(str(n), ingested_at=at(minutes=n)) for n in range(50)],
    )
    call_log = ExecutorLog(tmp_path)
    model = make_stub_model(
        on_call=call_log, workers=8, quota=Quota(requests_per_day=calls)
    )
    enriched_df = transform_new_postings(warehouse, Rules(), model).rows.where(
        "skills_source = 'llm'"
    )
    assert collect_by_job_id(enriched_df, "role_type") == {
        str(n): "devops" for n in range(enriched)
    }
    assert len(call_log.entries()) == 2 * enriched


def test_failures_are_reported_and_logged_once_across_a_restart(warehouse, caplog):
    populate_table(warehouse, BRONZE, map(posting, ["fine", "refused", "recovers"]))
    auth_errors = {("refused", task): ModelResponse(401) for task in ("skills", "role")}
    with crash_on_publish(SILVER):
        first_run_model = make_stub_model(
            auth_errors | {("recovers", "skills"): SERVER_ERROR_RESPONSE}
        )
        transform_new_postings(warehouse, Rules(), first_run_model)

    summary = transform_new_postings(
        warehouse, Rules(), make_stub_model(auth_errors)
    ).summary()
    counts = {"transformed": 3, "with_model_skills": 2, "on_keywords": 1}
    assert (
        summary == counts | {"model_failures": {"http_error": 2}}
        and "http_error" in caplog.text
    )
    expected_failures = [
        (*request, day(), "http_error", 401, 1, "regex") for request in auth_errors
    ]
    transform_new_postings(warehouse, Rules(), make_stub_model(auth_errors))
    assert_same_rows(warehouse[MODEL_FAILURES].read(), expected_failures)


def test_reprocess_refreshes_from_bronze_and_preserves_model_output(warehouse):
    populate_table(
        warehouse,
        BRONZE,
        [posting(key) for key in ("same", "tagged", "asked", "untracked")],
    )
    existing_rows = [
        posting("same", skills=["SQL"], skills_source="llm", transformed_at=at(-1)),
        posting("tagged", skills=["Old"], skills_source="regex"),
        posting(
            "asked", description="Rust", skills=["Rust", "sql"], skills_source="llm"
        ),
        posting("untracked", company="Stale", role_type="devops"),
        posting("orphan", skills=["Old"], skills_source="regex"),
    ]
    silver = populate_table(warehouse, SILVER, existing_rows)
    report = reprocess(warehouse, Rules())
    assert (report.changed, report.same, report.orphan) == (3, 1, 1)
    assert collect_by_job_id(silver.read(), "skills", "company", "role_type") == {
        "same": (["SQL"], None, None),
        "tagged": (["Python", "SQL"], None, None),
        "asked": (["sql"], None, None),
        "untracked": (None, None, "devops"),
        "orphan": (["Old"], None, None),
    }
    files_before = list_files(warehouse.root)
    assert (
        reprocess(warehouse, Rules()).changed == 0
        and list_files(warehouse.root) == files_before
    )


def test_prompts_include_full_text_and_handle_nulls(spark):
    rows = [(None, "x" * 30_000), ("Chef", None)]
    long_prompt, short_prompt = evaluate_expression(
        spark,
        build_prompt(ROLE_TASK, DEFAULT_ROLES),
        "title string, description string",
        rows,
    )
    assert "x" * 30_000 in long_prompt
    assert "\nChef\n\n" in short_prompt and all(
        role.label in short_prompt for role in DEFAULT_ROLES
    )


def test_runs_are_incremental_and_skip_writes_without_new_rows(warehouse, caplog):
    silver = populate_table(warehouse, SILVER, [posting("old", transformed_at=at(-5))])
    populate_table(warehouse, BRONZE, [posting("a"), posting("b", ingested_at=at(-3))])
    assert transform_new_postings(warehouse, Rules(), now=at(1)).row_count == 2
    assert "keyword fallback" in caplog.text

    populate_table(
        warehouse, BRONZE, [posting("old"), posting("late", ingested_at=at(-3))]
    )
    assert transform_new_postings(warehouse, Rules(), now=at(2)).row_count == 1
    assert collect_by_job_id(silver.read(), "transformed_at") == {
        "old": at(-5),
        "a": at(1),
        "b": at(1),
        "late": at(2),
    }

    files_before = list_files(warehouse.root)
    assert transform_new_postings(warehouse, Rules(), make_stub_model()).row_count == 0
    assert list_files(warehouse.root) == files_before


def test_restart_completes_run_without_repeating_model_calls(warehouse, tmp_path):
    populate_table(warehouse, BRONZE, map(posting, ["a", "done"]))
    silver = populate_table(warehouse, SILVER, [posting("done")])
    call_log = ExecutorLog(tmp_path)
    model = make_stub_model({("a", "skills"): UNPARSEABLE_RESPONSE}, call_log)
    with crash_on_publish(SILVER):
        transform_new_postings(warehouse, Rules(), model, at())
    transform_new_postings(warehouse, Rules(), model, at(hours=1))
    assert collect_by_job_id(silver.read(), "role_type") == {
        "a": "devops",
        "done": None,
    }
    assert call_log.entries() == ["a role", "a skills"]


def test_skills_backfill_only_updates_rows_with_null_source_and_valid_response(
    warehouse, tmp_path
):
    rows = [posting(job_id, skills=["old"]) for job_id in ("fine", "prose", "spent")]
    silver = populate_table(
        warehouse, SILVER, [*rows, posting("tagged", skills_source="regex")]
    )
    other_columns_df = silver.read().drop("skills", "skills_source")
    call_log = ExecutorLog(tmp_path)
    model = make_stub_model(
        {
            ("prose", "skills"): UNPARSEABLE_RESPONSE,
            ("spent", "skills"): QUOTA_EXHAUSTED_RESPONSE,
        },
        call_log,
    )

    report = backfill_with_model(warehouse, SKILLS_BACKFILL, Rules(), model, at())
    assert (report.updated, report.failed, report.deferred) == (1, 1, 1)
    assert call_log.entries() == ["fine skills", "prose skills", "spent skills"]
    assert collect_by_job_id(silver.read(), "skills", "skills_source") == {
        "fine": (["SQL"], "llm"),
        "prose": (["old"], None),
        "spent": (["old"], None),
        "tagged": (None, "regex"),
    }
    assert_same_rows(silver.read().drop("skills", "skills_source"), other_columns_df)

    next_day_report = backfill_with_model(
        warehouse, SKILLS_BACKFILL, Rules(), make_stub_model(), at(1)
    )
    assert collect_by_job_id(next_day_report.outcomes, "outcome") == {
        "prose": "updated",
        "spent": "updated",
    }


@pytest.mark.parametrize(
    "backfill", [SKILLS_BACKFILL, ROLE_BACKFILL], ids=lambda spec: spec.task
)
def test_backfill_without_model_is_noop(warehouse, backfill):
    populate_table(warehouse, SILVER, [posting("a")])
    files_before = list_files(warehouse.root)
    assert backfill_with_model(warehouse, backfill, Rules(), None).updated == 0
    assert list_files(warehouse.root) == files_before


def test_interrupted_role_backfill_keeps_committed_days_and_resumes(
    warehouse, tmp_path
):
    rows = [
        posting(job_id, transformed_at=at(offset))
        for offset, job_id in enumerate("abc")
    ]
    silver = populate_table(
        warehouse, SILVER, [*rows, posting("final", role_type="other")]
    )
    call_log = ExecutorLog(tmp_path)
    model = make_stub_model(on_call=call_log)
    with crash_on_publish(SILVER, survive=1):
        backfill_with_model(warehouse, ROLE_BACKFILL, Rules(), model, rows_per_commit=1)
    assert collect_by_job_id(silver.read(), "role_type") == {
        "a": "devops",
        "b": None,
        "c": None,
        "final": "other",
    }

    assert backfill_with_model(warehouse, ROLE_BACKFILL, Rules(), model).updated == 2
    assert call_log.entries() == ["a role", "b role", "c role"]


def test_default_backfill_reuses_committed_responses_after_crash(warehouse, tmp_path):
    silver = populate_table(warehouse, SILVER, [posting(str(n)) for n in range(1_700)])
    call_log = ExecutorLog(tmp_path)
    model = Model(make_stub_model(on_call=call_log).connect)
    with crash_on_publish(MODEL_REPLIES, survive=2):
        backfill_with_model(warehouse, ROLE_BACKFILL, Rules(), model)
    assert warehouse[MODEL_REPLIES].read().count() == 1_000
    assert silver.read().where("role_type = 'devops'").count() >= 500

    backfill_with_model(warehouse, ROLE_BACKFILL, Rules(), model)
    assert silver.read().where("role_type = 'devops'").count() == 1_700
    assert len(call_log.entries()) == 1_700 + model.policy.prompts_per_commit


def test_backfill_defers_rows_beyond_quota(warehouse):
    populate_table(warehouse, SILVER, map(posting, "abc"))
    model = make_stub_model(workers=2, quota=Quota(requests_per_day=2))
    report = backfill_with_model(warehouse, ROLE_BACKFILL, Rules(), model)
    assert collect_by_job_id(report.outcomes, "outcome") == {
        "a": "updated",
        "b": "updated",
        "c": "deferred",
    }
    rerun = backfill_with_model(warehouse, ROLE_BACKFILL, Rules(), model)
    assert (report.updated, report.deferred, rerun.updated, rerun.deferred) == (
        2,
        1,
        0,
        1,
    )


def test_skill_cleanup_resumes_after_crash_and_is_idempotent(warehouse):
    skills_by_job = {
        "a": [" sql", "SQL", "Rust"],
        "b": [None],
        "clean": ["Python"],
        "empty": [],
        "null": None,
    }
    rows = [
        posting(key, skills=skills_by_job[key], transformed_at=at(offset))
        for offset, key in enumerate(skills_by_job)
    ]
    silver = populate_table(warehouse, SILVER, rows)
    with crash_on_publish(SILVER, survive=1):
        reclean_stored_skills(warehouse, DEFAULT_ALIASES, rows_per_commit=1)
    assert collect_by_job_id(silver.read(), "skills") == skills_by_job | {"a": ["sql"]}

    assert reclean_stored_skills(warehouse, DEFAULT_ALIASES) == CleanupReport(
        3, 1, 3, 2, 1
    )
    assert collect_by_job_id(silver.read(), "skills") == skills_by_job | {
        "a": ["sql"],
        "b": [],
    }
    files_before = list_files(warehouse.root)
    assert reclean_stored_skills(warehouse, DEFAULT_ALIASES).rows_changed == 0
    assert list_files(warehouse.root) == files_before


def test_posting_count_backfill_adds_column_and_skips_days_without_arrivals(warehouse):
    snapshots = [
        {"snapshot_date": day(), "category": "it-jobs", "country": country}
        for country in ("us", "ca")
    ]
    populate_table(warehouse, DEMAND_HISTORY.without("new_postings_today"), snapshots)
    populate_table(
        warehouse, BRONZE, [posting("a"), posting("b"), posting("c", ingested_at=at(1))]
    )
    assert [backfill_new_posting_counts(warehouse) for _ in range(2)] == [1, 0]
    assert_same_rows(
        warehouse[DEMAND_HISTORY].read().select("country", "new_postings_today"),
        [("us", 2), ("ca", None)],
    )

"""End-to-end CLI tests, from an empty warehouse directory to report output."""

from __future__ import annotations

import json

import pytest

from tests.builders import (
    make_search_result,
    call,
    day,
    page,
    posting,
    write_parquet_file,
)
from tests.comparison import assert_same_rows
from vacancymill import cli
from vacancymill.catalog import QUERIES
from vacancymill.schemas import ARRIVALS, MODEL_CALLS, SEARCH_PAGES


@pytest.fixture
def run(warehouse, capsys):
    def run_job(*arguments: object) -> dict:
        cli.main([*map(str, arguments), "--warehouse", warehouse.root])
        return json.loads(capsys.readouterr().out)

    return run_job


def test_daily_workflow_end_to_end(spark, warehouse, run, tmp_path):
    pages_path = write_parquet_file(
        tmp_path / "pages.parquet",
        SEARCH_PAGES,
        [page(1, make_search_result(1), make_search_result(2), 3)],
    )
    calls_path = write_parquet_file(
        tmp_path / "calls.parquet", MODEL_CALLS, [call(1, "1", "role", "devops")]
    )

    assert run("migrate") == {"added_columns": {}}
    report = run("daily", "--pages", pages_path, "--date", day())
    assert (report["ingested"], report["rejected"], report["transformed"]) == (2, 1, 2)
    assert run("backfill", "roles", "--replay", calls_path) == {
        "updated": 1,
        "failed": 1,
        "deferred": 0,
    }
    assert run("backfill", "clean-skills")["mentions_after"] == 4
    assert run("publish", "--date", day())["role_skill_history"] == 2
    assert run("reprocess") == {"changed": 0, "unchanged": 2, "orphans": 0}
    assert run("export", "--to", tmp_path / "export")["role_skill_history"] == 2
    assert run("rebuild", "demand") == {"written": 1}
    assert run("stream", "weekly-skills") == {"caught_up": "weekly-skills"}
    assert len(run("compact", "silver_job_postings")["folders_in_use"]) == 1

    for country, expected in (("us", [("Python", 1), ("SQL", 2)]), ("nowhere", [])):
        output_path = str(tmp_path / country)
        query_args = ["top_skills_by_role", f"country={country}", "role_type=devops"]
        cli.main(
            ["query", *query_args, "--data", warehouse.root, "--output", output_path]
        )
        assert_same_rows(
            spark.read.parquet(output_path).select("skill", "skill_rank"), expected
        )

    scan_args = [
        "source_table_scan",
        "table=demand_history",
        "columns=country,total_postings",
    ]
    cli.main(
        [
            "query",
            *scan_args,
            "--data",
            f"{tmp_path}/export",
            "--output",
            f"{tmp_path}/scan",
        ]
    )
    assert_same_rows(spark.read.parquet(str(tmp_path / "scan")), [("us", 2)])


def test_adopted_export_supports_incremental_loads(run, awkward, tmp_path):
    feed_path = write_parquet_file(
        tmp_path / "feed.parquet",
        ARRIVALS,
        [posting("7", arrival_seq=1), posting("new", arrival_seq=2)],
    )
    run("migrate", "--adopt", awkward)
    assert run("ingest", "--feed", feed_path) == {"ingested": 1, "rejected": 0}
    assert run("versions", "--feed", feed_path) == {"written": 2}
    assert run("enrich")["transformed"] > 1
    assert run("enrich")["transformed"] == 0


def test_job_exits_when_api_key_is_missing(run, monkeypatch):
    monkeypatch.delenv(cli.MODEL_KEY_ENV_VAR, raising=False)
    with pytest.raises(SystemExit, match=cli.MODEL_KEY_ENV_VAR):
        run("enrich", "--model", "https://model.invalid/chat", "small")


def test_user_errors_exit_with_message(run, awkward):
    with pytest.raises(SystemExit, match="there is no table at"):
        run("publish")
    with pytest.raises(SystemExit, match="are: country, role_type"):
        cli.main(["query", "top_skills_by_role", "role=devops", "--data", awkward])


def test_list_prints_every_query_with_description(capsys):
    cli.main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == sorted(QUERIES)
    assert all(line.endswith(".") for line in lines)

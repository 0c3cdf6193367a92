"""Report tests on small tables with hand-calculated expected results."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from tests.builders import at, day, posting, write_export
from tests.comparison import assert_same_rows
from tests.generated import generate_empty_tables
from vacancymill.catalog import QUERIES
from vacancymill.schemas import ARRIVALS, BRONZE, DEMAND_HISTORY, SILVER, SKILL_HISTORY

APRIL, MAY, JUNE, JULY = (date(2026, month, 1) for month in (4, 5, 6, 7))


@pytest.fixture
def answer(spark, tmp_path):
    def run_query(name: str, tables: dict):
        return QUERIES[name](
            spark, write_export(tmp_path, generate_empty_tables() | tables)
        )

    return run_query


def make_ingested_tables(*months_and_values: tuple[date, dict]) -> dict:
    """Build identical bronze and silver postings, each ingested on the 15th of its month."""
    rows = [
        posting(str(index), ingested_at=datetime(month.year, month.month, 15), **values)
        for index, (month, values) in enumerate(months_and_values)
    ]
    return {BRONZE: rows, SILVER: rows}


def make_snapshot_row(snapshot_date: date, **overrides: object) -> dict:
    return {
        "snapshot_date": snapshot_date,
        "country": "us",
        "category": "it-jobs",
    } | overrides


def test_skill_growth(answer):
    skill_lists = [
        (APRIL, ["A", "A"]),
        *[(APRIL, None)] * 3,
        (MAY, ["A", "B"]),
        (MAY, []),
        (JULY, ["A"]),
    ]
    result_df = answer(
        "skill_growth",
        make_ingested_tables(
            *((month, {"skills": skills}) for month, skills in skill_lists)
        ),
    )
    assert_same_rows(
        result_df.drop("country", "category"),
        [
            (APRIL, "A", 1, 4, 25.0, None, None),
            (MAY, "A", 1, 2, 50.0, 25.0, 2.0),
            (MAY, "B", 1, 2, 50.0, 0.0, None),
            (JULY, "A", 1, 1, 100.0, None, None),
        ],
    )


def test_skill_rank_changes(answer):
    stable_shares = {f"s{index:02d}": 50.0 for index in range(14)}
    shares_by_date = {
        day(): stable_shares | {"old": 2.0, "new": 1.0},
        day(9): stable_shares | {"new": 99.0},
    }
    rows = [
        make_snapshot_row(snapshot_date, skill=skill, pct_of_postings=share)
        for snapshot_date, shares_by_skill in shares_by_date.items()
        for skill, share in shares_by_skill.items()
    ]
    assert_same_rows(
        answer("skill_rank_changes", {SKILL_HISTORY: rows}).drop("country", "category"),
        [
            (day(9), "new", day(), 1, 16, "entered"),
            (day(9), "old", day(), None, 15, "left"),
            *(
                (day(9), skill, day(), n + 2, n + 1, "stayed")
                for n, skill in enumerate(stable_shares)
            ),
        ],
    )


def test_repost_chains(answer):
    def make_posting(job_id: str, day_offset: int, company: str = "Acme") -> dict:
        return posting(
            job_id, company=company, location="Here", ingested_at=at(day_offset)
        )

    rows = [
        make_posting("a", 0),
        make_posting("b", 30, " ACME "),
        make_posting("c", 60),
    ]
    rows += [
        make_posting("d", 91),
        make_posting("e", 0, " "),
        make_posting("f", 0, " "),
    ]
    assert_same_rows(
        answer("repost_chains", {BRONZE: rows}),
        [
            ("a", "a", 0, 3),
            ("b", "a", 1, 3),
            ("c", "a", 2, 3),
            *((job_id, job_id, 0, 1) for job_id in "def"),
        ],
    )


def test_posting_versions(answer):
    titles = ["Cook", "Cook", "Chef", "Cook"]
    rows = [
        posting("a", arrival_seq=n, title=title, ingested_at=at(n))
        for n, title in enumerate(titles)
    ]
    result_df = answer(
        "posting_versions", {ARRIVALS: [*rows, rows[0], posting(None, arrival_seq=9)]}
    )
    assert_same_rows(
        result_df.drop("job_id", "salary_min", "salary_max"),
        [
            (1, "Cook", at(0), at(2), 2),
            (2, "Chef", at(2), at(3), 1),
            (3, "Cook", at(3), None, 1),
        ],
    )


def test_snapshot_gaps(answer):
    rows = [
        *(make_snapshot_row(day(offset)) for offset in (0, 1, 4, 5)),
        make_snapshot_row(day(2), country="ca"),
    ]
    assert_same_rows(
        answer("snapshot_gaps", {DEMAND_HISTORY: rows}).drop("table_name", "segment"),
        [("us", day(2), day(3), 2, False), ("ca", day(3), day(5), 3, True)],
    )


def test_salary_index_by_country(answer):
    salaries = [
        (APRIL, "us", 50),
        (MAY, "us", 80),
        (MAY, "us", 120),
        (MAY, "ca", 40),
        (JUNE, "ca", 50),
    ]
    tables = make_ingested_tables(
        *(
            (
                month,
                {
                    "country": country,
                    "salary_min": midpoint - 10,
                    "salary_max": midpoint + 10,
                },
            )
            for month, country, midpoint in salaries
        )
    )
    assert_same_rows(
        answer("salary_index_by_country", tables).drop("category"),
        [
            ("us", APRIL, 1, 50.0, MAY, 50.0),
            ("us", MAY, 2, 100.0, MAY, 100.0),
            ("ca", MAY, 1, 40.0, MAY, 100.0),
            ("ca", JUNE, 1, 50.0, MAY, 125.0),
        ],
    )


def test_restate_skill_history(answer):
    skill_lists = [
        (APRIL, ["SQL", "sql", "Rust"]),
        (APRIL, None),
        (MAY, [" Python "]),
        (MAY, ["SQL"]),
    ]
    stale_snapshots = [
        make_snapshot_row(snapshot_date, skill="stale")
        for snapshot_date in (APRIL, MAY, JUNE)
    ]
    tables = make_ingested_tables(
        *((month, {"skills": skills}) for month, skills in skill_lists)
    )
    result_df = answer(
        "restate_skill_history", tables | {SKILL_HISTORY: stale_snapshots}
    )
    assert_same_rows(
        result_df.drop("country", "category"),
        [
            (MAY, "SQL", 1, 2, 50.0),
            (JUNE, "SQL", 2, 4, 50.0),
            (JUNE, "Python", 1, 4, 25.0),
        ],
    )


def test_counts_null_and_duplicate_keys(answer):
    tables = {
        BRONZE: map(posting, [None, "a", "a", "b", "b", "c"]),
        DEMAND_HISTORY: [
            make_snapshot_row(day(), category=None),
            make_snapshot_row(day()),
            make_snapshot_row(day(1)),
        ],
    }
    violations_df = answer("check_table_keys", tables).where(
        "null_keys + repeated_keys > 0"
    )
    assert_same_rows(violations_df, [(BRONZE.name, 1, 2), (DEMAND_HISTORY.name, 1, 0)])

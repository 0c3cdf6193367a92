"""Generators for complete synthetic test datasets with deliberately dirty data."""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta
from itertools import product
from random import Random

from vacancymill import schemas
from vacancymill.rules import DEFAULT_ALIASES, DEFAULT_ROLES, DEFAULT_TERMS, Term
from vacancymill.schemas import TableSpec

Tables = dict[TableSpec, list[dict]]

# The generated date range spans the start of daylight saving time in North America.
_START = datetime(2026, 2, 1)

_NAMES = [
    *(
        "Python",
        "python",
        "SQL",
        "SQL Server",
        "Go",
        "go",
        "C++",
        "C#",
        ".NET",
        "Java",
        "AWS",
    ),
    *(
        "JavaScript",
        "Postgres",
        "PostgreSQL",
        "k8s",
        "Apache Spark",
        "Spark",
        "node js",
        "CI/CD",
    ),
    *(
        "Sévrix",
        "SÉVRIX",
        ".*",
        "a\\E(",
        "熟悉",
        "R&D",
        "scikit learn",
        "🚀",
        "Ｚ",
        "C++17",
    ),
]
_PHRASES = [
    *(
        "hybrid",
        "Remote",
        "remotely",
        "100%\xa0remote",
        "on‑site",
        "on\nsite",
        "main office",
    ),
    *("WFH_", "work from home", "ASP.NET", "Amazon Web Services", "éSQL", "and", "…"),
]
_SEPARATORS = [" ", " ", " ", ", ", "", "_", "\n", "\xa0", "/"]
_CREATED_TIMESTAMPS = [
    *(
        "2026-02-01",
        "20260301",
        "2026-03-08T02:30:00Z",
        "2026-02-28T23:30:00-05:00",
        "2031-01-01",
    ),
    *(
        "2026-04-01 10:00",
        "2026-02-30",
        "2026",
        "",
        " 2026-02-01",
        "2026-02-01T24:00",
        None,
    ),
    *("0001-01-01", "1582-10-10", "9999-12-31T23:59:59"),
]
_CATEGORIES = ["it-jobs", "it-jobs", "engineering-jobs", "IT-Jobs", "", None]
_COMPANIES = [
    "Agency",
    "Agency",
    "Agency",
    " agency ",
    "Émile & Co",
    "Mill",
    "Forge",
    "",
    None,
]
_LOCATIONS = [
    "Ash, North",
    "Ash, North",
    "Elm , Old, South ",
    "US",
    ", North",
    "Oak,",
    "",
    None,
]
_SALARIES = [
    50_000.0,
    60_000.0,
    70_000.5,
    90_000.0,
    120_000.0,
    0.0,
    -1.0,
    25.0,
    9e6,
    None,
]
_ROLES = [
    "data_engineering",
    "data_engineering",
    "devops",
    "accounting",
    "other",
    "Chef",
    None,
]
_ROLE_REPLIES = [
    '"DevOps"',
    " accounting\n",
    "devops.",
    "' devops '",
    "`data_science`\xa0",
    "",
]
_MALFORMED_SKILL_REPLIES = [
    "none",
    "['SQL']",
    '["SQL",]',
    '[["SQL"]]',
    '["a[0]"]',
    "[NaN]",
    '["SQL"',
    "",
]
_MALFORMED_RESPONSE_BODIES = [
    "",
    "<html>",
    '{"results": null}',
    '{"results": [',
    '{"results": []} x',
    None,
]


class _RowGenerator(Random):
    def moment(self) -> datetime:
        """Sample a timestamp. Few times of day are used so ties and exact 24h/72h gaps occur."""
        minutes = self.choice([0, 150, 150, 210, 720, 1439])
        return _START + timedelta(
            self.choice([self.randrange(75), 32, 34, 35]), minutes=minutes
        )

    def job_id(self, upper_bound: int) -> str:
        """Sample a skewed job ID: about a third of calls return the same hot key."""
        return (
            "7"
            if self.random() < 1 / 3
            else self.choice(["", "", "0"]) + str(self.randrange(upper_bound))
        )

    def text(self) -> str | None:
        words = self.choices(_NAMES + _PHRASES, k=self.randrange(12))
        return (
            "".join(self.choice(_SEPARATORS) + word for word in words)
            if words
            else None
        )

    def skills(self) -> list[str | None] | None:
        dirty_values = [None, "", " ", " Python\t", "\xa0SQL"]
        return (
            self.choices(_NAMES + dirty_values, k=self.randrange(7))
            if self.random() < 0.9
            else None
        )

    def posting(self, job_id: str | None) -> dict:
        return {
            "job_id": job_id,
            "title": self.choice(
                ["Engineer", "Engineer", " ENGINEER ", "Go lead", "", None]
            ),
            "description": self.text(),
            "location": self.choice(_LOCATIONS),
            "company": self.choice(_COMPANIES),
            "salary_min": self.choice(_SALARIES),
            "salary_max": self.choice(_SALARIES),
            "salary_is_predicted": self.choice(["0", "1", " 1", "true", "", None]),
            "created": self.choice(_CREATED_TIMESTAMPS),
            "category": self.choice(_CATEGORIES),
            "ingested_at": self.moment(),
            "country": self.choice(["us", "us", "ca"]),
        }

    def transformed(self, source_row: dict) -> dict:
        updates = {"description": self.text()} if self.random() < 0.1 else {}
        return (source_row | updates) | {
            "salary_is_predicted": self.choice([True, False, False, None]),
            "created": self.choice(
                [self.moment().date(), source_row["ingested_at"].date(), None]
            ),
            "work_type": self.choice(["remote", "hybrid", None]),
            "skills": self.skills(),
            "skills_source": self.choice(["llm", "llm", "regex", "LLM", None]),
            "role_type": self.choice(_ROLES),
            "transformed_at": self.moment() + timedelta(self.choice([0, 90])),
        }

    def delivery(self, arrival_seq: int) -> dict:
        fixed_fields = {
            "title": "Engineer",
            "description": None,
            "salary_min": 1.0,
            "salary_max": None,
        }
        row = self.posting(self.job_id(260) if self.random() < 0.95 else None)
        return (
            row
            | {"arrival_seq": arrival_seq}
            | (fixed_fields if self.random() < 0.5 else {})
        )

    def element(self) -> object:
        if self.random() < 0.05:
            return self.choice([None, 3, "text", [], {}])
        row = self.posting(self.job_id(300))
        api_fields = {
            "id": self.choice([row["job_id"]] * 8 + [self.randrange(300), None]),
            "category": self.choice(
                [{"tag": row["category"]}] * 12 + [{}, "it-jobs", None]
            ),
            "location": self.choice([{"display_name": row["location"]}, {}, None]),
            "company": {"display_name": row["company"]},
            "salary_max": self.choice([row["salary_max"], 80_000, "80000", True]),
            "ingested_at": "an unknown key",
        }
        return {
            key: value
            for key, value in (row | api_fields).items()
            if self.random() < 0.98
        }

    def page(self, fetch_id: int) -> dict:
        results = [self.element() for _ in range(self.randrange(9))]
        body = json.dumps(
            {"results": results}, ensure_ascii=fetch_id % 2 == 0, indent=fetch_id % 3
        )
        return {
            "fetch_id": fetch_id,
            "fetched_at": self.moment(),
            "country": self.choice(["us", "ca", "fr"]),
            "category": self.choice(["it-jobs", "engineering-jobs"]),
            "page_no": self.choice([1, 1, 2]),
            "http_status": self.choice([200] * 10 + [503, None]),
            "body": (
                body if self.random() < 0.8 else self.choice(_MALFORMED_RESPONSE_BODIES)
            ),
        }

    def call(self, call_id: int) -> dict:
        task = self.choice(["skills", "role"])
        parseable_reply = (
            "Sure: "
            + json.dumps([*(self.skills() or []), 7, {"a": "b"}])
            + ' or ["Go"]'
        )
        skill_replies = [
            parseable_reply,
            parseable_reply,
            self.choice(_MALFORMED_SKILL_REPLIES),
        ]
        return {
            "call_id": call_id,
            "job_id": self.job_id(220),
            "task": task,
            "called_at": self.moment()
            + timedelta(microseconds=self.choice([0, 0, 999_999])),
            "http_status": self.choice([200, 200, 200, 200, 429, 429, 429, 500, None]),
            "retry_after_s": self.choice([0.25, 2.0, 60.0, 60.5, None]),
            "reply": self.choice(
                [*(skill_replies if task == "skills" else _ROLE_REPLIES), None]
            ),
            "total_tokens": self.choice([200, 3_000, 2_000_000_000, None]),
        }

    def history(self, spec: TableSpec, dates: list[date]) -> list[dict]:
        skills = _NAMES[:22] if "skill" in spec.columns else [None]
        segments = {
            "role_type": ["data_engineering", "accounting"],
            "category": ["it-jobs", ""],
        }
        segment_column = "role_type" if "role_type" in spec.columns else "category"
        metric_values = {"bigint": [1, 9, 10, 40], "double": [0.0, 2.5, 2.5, 4.9, 5.0]}
        return [
            {
                name: self.choice(metric_values[dtype])
                for name, dtype in spec.types.items()
                if dtype in metric_values
            }
            | {
                "snapshot_date": snapshot_date,
                "country": country,
                segment_column: value,
                "skill": skill,
            }
            | {
                "aggregated_at": self.moment(),
                "new_postings_today": self.choice([0, 3, None]),
            }
            for snapshot_date, country, value in product(
                dates, ["us", "ca"], segments[segment_column]
            )
            if self.random() < 0.7
            for skill in skills
            if self.random() < 0.9
        ]

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 10) + rows[:1] * 20
        return self.sample(rows, len(rows))


def _build_rule_tables() -> Tables:
    terms = [
        *DEFAULT_TERMS,
        Term(".NET"),
        Term("Sévrix"),
        Term("GO", True),
        Term("R&D"),
        Term(".*"),
    ]
    aliases = DEFAULT_ALIASES | {"asp.net": ".NET", "spark": "Flint"}
    return {
        schemas.SKILL_TERMS: [
            {"term": text, "term_order": index // 2, "case_sensitive": case_sensitive}
            for index, (text, case_sensitive) in enumerate(terms)
        ],
        schemas.SKILL_ALIASES: [
            {"spelling": alias, "canonical": canonical}
            for alias, canonical in aliases.items()
        ],
        schemas.ROLE_TYPES: [
            {"role_type": label, "is_tech": is_tech} for label, is_tech in DEFAULT_ROLES
        ],
    }


def generate_edge_case_tables(seed: int) -> Tables:
    generator = _RowGenerator(seed)
    bronze_rows = [
        generator.posting(job_id) for job_id in [*map(str, range(200)), "07", "x-7", ""]
    ]
    source_rows = [
        *generator.sample(bronze_rows, 140),
        generator.posting("orphan-0"),
        generator.posting("250"),
    ]
    dates = [
        (_START + timedelta(offset)).date()
        for offset in (3, 20, 21, 22, 35, 60, 74, 80)
    ]
    return {
        schemas.BRONZE: bronze_rows,
        schemas.SILVER: [generator.transformed(row) for row in source_rows],
        schemas.ARRIVALS: generator.with_copies(
            [generator.delivery(i) for i in range(400)]
        ),
        schemas.SEARCH_PAGES: generator.with_copies(
            [generator.page(i) for i in range(80)]
        ),
        schemas.MODEL_CALLS: generator.with_copies(
            [generator.call(i) for i in range(1500)]
        ),
        **{spec: generator.history(spec, dates) for spec in schemas.GOLD},
        **_build_rule_tables(),
    }


def generate_empty_tables() -> Tables:
    return {spec: [] for spec in generate_edge_case_tables(0)} | _build_rule_tables()

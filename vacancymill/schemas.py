"""Explicit schemas for all tables. The library never uses schema inference."""

from __future__ import annotations

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class TableSpec:
    """A table's name, schema and key.

    ``dated_by`` names the date or timestamp column used to prune and overwrite rows by calendar
    day. Tables without one are always fully overwritten. ``nullable_keys`` lists the key columns
    in which null is a valid key value.
    """

    name: str
    ddl: str
    key: tuple[str, ...]
    dated_by: str | None = None
    nullable_keys: tuple[str, ...] = ()

    @property
    def types(self) -> dict[str, str]:
        return dict(field.split() for field in self.ddl.split(","))

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def required(self) -> list[str]:
        """The non-nullable columns."""
        non_nullable = {*self.key, self.dated_by}.difference(self.nullable_keys)
        return [name for name in self.columns if name in non_nullable]

    def without(self, *columns: str) -> TableSpec:
        """Return a copy without ``columns``, matching the schema before they were added."""
        remaining_fields = (
            f"{name} {data_type}"
            for name, data_type in self.types.items()
            if name not in columns
        )
        return replace(self, ddl=", ".join(remaining_fields))


# Inputs

SEARCH_PAGES = TableSpec(
    "search_pages",
    """fetch_id bigint, fetched_at timestamp_ntz, country string, category string, page_no int,
    http_status int, body string""",
    key=("fetch_id",),
    dated_by="fetched_at",
)

MODEL_CALLS = TableSpec(
    "model_calls",
    """call_id bigint, job_id string, task string, called_at timestamp_ntz, http_status int,
    retry_after_s double, reply string, total_tokens int""",
    key=("call_id",),
    dated_by="called_at",
)

# Postings

BRONZE = TableSpec(
    "bronze_job_postings",
    """job_id string, title string, description string, location string, company string,
    salary_min double, salary_max double, salary_is_predicted string, created string,
    category string, ingested_at timestamp_ntz, country string, redirect_url string,
    contract_type string""",
    key=("job_id",),
    dated_by="ingested_at",
)

ARRIVALS = TableSpec(
    "posting_arrivals",
    f"arrival_seq bigint, {BRONZE.ddl}",
    key=("arrival_seq",),
    dated_by="ingested_at",
)

SILVER = TableSpec(
    "silver_job_postings",
    """job_id string, title string, description string, location string, company string,
    salary_min double, salary_max double, salary_is_predicted boolean, created date,
    category string, country string, work_type string, skills array<string>,
    skills_source string, role_type string, transformed_at timestamp_ntz""",
    key=("job_id",),
    dated_by="transformed_at",
)

# Published snapshots

DEMAND_HISTORY = TableSpec(
    "demand_history",
    """snapshot_date date, category string, country string, total_postings bigint,
    aggregated_at timestamp_ntz, new_postings_today bigint""",
    key=("snapshot_date", "category", "country"),
    dated_by="snapshot_date",
)

SALARY_HISTORY = TableSpec(
    "salary_history",
    """snapshot_date date, category string, country string, total_salary_postings bigint,
    posting_count_predicted bigint, avg_midpoint double, avg_salary_min double,
    avg_salary_max double, aggregated_at timestamp_ntz""",
    key=("snapshot_date", "category", "country"),
    dated_by="snapshot_date",
)

SKILL_HISTORY = TableSpec(
    "skill_history",
    """snapshot_date date, skill string, country string, category string,
    skill_posting_count bigint, total_postings bigint, pct_of_postings double,
    aggregated_at timestamp_ntz""",
    key=("snapshot_date", "skill", "country", "category"),
    dated_by="snapshot_date",
)

ROLE_SKILL_HISTORY = TableSpec(
    "role_skill_history",
    """snapshot_date date, skill string, country string, role_type string,
    skill_posting_count bigint, total_postings bigint, pct_of_postings double,
    aggregated_at timestamp_ntz""",
    key=("snapshot_date", "skill", "country", "role_type"),
    dated_by="snapshot_date",
)

GOLD = (DEMAND_HISTORY, SALARY_HISTORY, SKILL_HISTORY, ROLE_SKILL_HISTORY)

# Quarantine and audit tables

REJECTED_POSTINGS = TableSpec(
    "rejected_postings",
    """fetch_id bigint, position int, fetched_at timestamp_ntz, reason string,
    missing array<string>, raw string""",
    key=("fetch_id", "position"),
    dated_by="fetched_at",
)

REJECTED_ARRIVALS = replace(ARRIVALS, name="rejected_arrivals")

MODEL_REPLIES = TableSpec(
    "model_replies",
    """job_id string, task string, status string, reply string, attempts int, paused_s double,
    calls string, asked_at timestamp_ntz, http_status int, prompt_digest bigint""",
    key=("job_id", "task", "asked_at"),
    dated_by="asked_at",
)

MODEL_FAILURES = TableSpec(
    "model_failures",
    """job_id string, task string, ingest_date date, cause string, http_status int, attempts int,
    skills_source string""",
    key=("job_id", "task"),
    dated_by="ingest_date",
)

POSTING_VERSIONS = TableSpec(
    "posting_versions",
    """job_id string, version_no bigint, title string, salary_min double, salary_max double,
    valid_from timestamp_ntz, valid_to timestamp_ntz, deliveries bigint""",
    key=("job_id", "version_no"),
)

# Rule lists

SKILL_TERMS = TableSpec(
    "skill_terms", "term string, term_order int, case_sensitive boolean", key=("term",)
)

SKILL_ALIASES = TableSpec(
    "skill_aliases", "spelling string, canonical string", key=("spelling",)
)

ROLE_TYPES = TableSpec(
    "role_types", "role_type string, is_tech boolean", key=("role_type",)
)

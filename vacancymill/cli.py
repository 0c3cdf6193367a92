"""Command-line interface with one subcommand per job. Each job prints a one-line JSON summary."""

from __future__ import annotations

import inspect
import json
import logging
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict, replace
from datetime import date
from urllib.parse import parse_qsl

from pyspark.sql import SparkSession

from vacancymill.catalog import QUERIES
from vacancymill.functions.base import date_literal, utc_now
from vacancymill.operators.keys import KeyViolationError, SchemaMismatchError
from vacancymill.plans import (
    backfills,
    bronze,
    fetch,
    gold,
    history,
    migrate,
    silver,
    versions,
)
from vacancymill.plans.daily import run_daily
from vacancymill.plans.reprocess import reprocess
from vacancymill.rules import Rules
from vacancymill.schemas import (
    ARRIVALS,
    BRONZE,
    GOLD,
    MODEL_CALLS,
    MODEL_FAILURES,
    MODEL_REPLIES,
    REJECTED_POSTINGS,
    SILVER,
    TableSpec,
)
from vacancymill.session import build_session
from vacancymill.sources import sinks
from vacancymill.sources.clients import (
    CONSERVATIVE_POLICY,
    ChatClient,
    create_hosted_model,
)
from vacancymill.sources.exports import export_table
from vacancymill.sources.model import Quota
from vacancymill.sources.pages import read_pages
from vacancymill.sources.replay import AnyModel, Replay
from vacancymill.sources.rule_lists import load_rules
from vacancymill.sources.search import HttpSearch, create_live_fetcher
from vacancymill.sources.tables import ConcurrentModificationError
from vacancymill.sources.warehouse import Warehouse, get_export_path
from vacancymill.streaming import aggregates, new_postings, refresh, reply_join, spells
from vacancymill.streaming.runner import FileStreamSource

# Read secrets from environment variables to keep them out of process listings and shell history.
SEARCH_CREDENTIALS_ENV_VAR = "VACANCYMILL_SEARCH_CREDENTIALS"
MODEL_KEY_ENV_VAR = "VACANCYMILL_MODEL_KEY"
DATABASE_CREDENTIALS_ENV_VAR = "VACANCYMILL_DATABASE_CREDENTIALS"

_TABLES = {
    spec.name: spec
    for spec in (
        *migrate.CORE_TABLES,
        MODEL_CALLS,
        MODEL_FAILURES,
        MODEL_REPLIES,
        REJECTED_POSTINGS,
        aggregates.SEEN_CALLS,
        new_postings.FIRST_DELIVERIES,
        reply_join.SEEN_POSTINGS,
        reply_join.SEEN_REPLIES,
        spells.LISTING_SPELLS,
        spells.SEEN_DELIVERIES,
    )
}

# Input and configuration errors, reported as a message rather than a traceback.
_EXPECTED_ERRORS = (
    FileNotFoundError,
    ConcurrentModificationError,
    KeyViolationError,
    SchemaMismatchError,
    bronze.InvalidPageError,
    fetch.FetchError,
)


def _read_secret(env_var: str) -> str:
    if not os.environ.get(env_var):
        raise SystemExit(f"the environment variable {env_var} is not set")
    return os.environ[env_var]


def _open_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse)


def _load_rules(spark: SparkSession, args: Namespace) -> Rules:
    return load_rules(spark, args.warehouse)


def _build_model(spark: SparkSession, args: Namespace) -> AnyModel | None:
    if args.replay:
        return Replay(spark.read.schema(MODEL_CALLS.ddl).parquet(args.replay))
    if not args.model:
        return None
    quota = Quota(args.requests_per_day, args.tokens_per_minute)
    policy = replace(
        CONSERVATIVE_POLICY, workers=args.workers, pace_s=args.pace, quota=quota
    )
    return create_hosted_model(
        ChatClient(*args.model, _read_secret(MODEL_KEY_ENV_VAR)), policy
    )


def _migrate(spark: SparkSession, args: Namespace) -> dict:
    """Create missing tables and add missing columns."""
    return {
        "added_columns": migrate.migrate(Warehouse(spark, args.warehouse, args.adopt))
    }


def _import_table(spark: SparkSession, args: Namespace) -> dict:
    """Copy a table from a relational database."""
    jdbc_options = dict(parse_qsl(os.environ.get(DATABASE_CREDENTIALS_ENV_VAR, "")))
    source_table = args.source_table or args.table
    batch = migrate.import_table(
        _open_warehouse(spark, args),
        _TABLES[args.table],
        args.jdbc_url,
        source_table,
        jdbc_options,
    )
    return {"imported": batch.row_count}


def _fetch(spark: SparkSession, args: Namespace) -> dict:
    """Fetch today's search pages into a landing folder."""
    search_client = HttpSearch(
        args.url, dict(parse_qsl(_read_secret(SEARCH_CREDENTIALS_ENV_VAR)))
    )
    fetch_date_df = spark.range(1).select(
        date_literal(utc_now().date()).alias("fetch_date")
    )
    requests_df = fetch.SearchGrid(args.countries, args.categories).requests(
        fetch_date_df
    )
    pages_df = fetch.land_pages(
        requests_df,
        create_live_fetcher(search_client, args.pages_per_cell),
        args.pages,
        args.strict,
    )
    sum_exprs = (
        f"sum({name}) AS {name}" for name in ("pages", "failed_pages", "results")
    )
    return (
        fetch.build_fetch_report(requests_df, pages_df)
        .selectExpr(*sum_exprs)
        .first()
        .asDict()
    )


def _ingest(spark: SparkSession, args: Namespace) -> dict:
    """Load search pages or a flat feed into bronze."""
    if args.pages:
        result = bronze.ingest_pages(
            _open_warehouse(spark, args), read_pages(spark, args.pages), args.strict
        )
    else:
        arrivals_df = spark.read.schema(ARRIVALS.ddl).parquet(args.feed)
        result = bronze.ingest_feed(_open_warehouse(spark, args), arrivals_df)
    return {
        "ingested": result.appended.row_count,
        "rejected": result.rejected.row_count,
    }


def _enrich(spark: SparkSession, args: Namespace) -> dict:
    """Move new bronze postings into silver."""
    warehouse = _open_warehouse(spark, args)
    rules = _load_rules(spark, args)
    model = _build_model(spark, args)
    return silver.transform_new_postings(warehouse, rules, model).summary()


def _reprocess(spark: SparkSession, args: Namespace) -> dict:
    """Rebuild silver from bronze without calling the model."""
    report = reprocess(_open_warehouse(spark, args), _load_rules(spark, args))
    return {
        "changed": report.changed,
        "unchanged": report.same,
        "orphans": report.orphan,
    }


def _export(spark: SparkSession, args: Namespace) -> dict:
    """Export the current table contents as plain Parquet for external tools."""
    warehouse = _open_warehouse(spark, args)
    return {
        spec.name: export_table(
            warehouse.existing(spec), get_export_path(args.to, spec), args.columns
        )
        for spec in map(_TABLES.get, args.tables)
    }


def _publish(spark: SparkSession, args: Namespace) -> dict:
    """Publish the four snapshots for a day."""
    batches = gold.refresh_snapshots(
        _open_warehouse(spark, args), args.date, _load_rules(spark, args).roles
    )
    return {spec.name: batch.row_count for spec, batch in batches.items()}


def _daily(spark: SparkSession, args: Namespace) -> dict:
    """Ingest, enrich and publish in one run."""
    warehouse = _open_warehouse(spark, args)
    rules = _load_rules(spark, args)
    model = _build_model(spark, args)
    return asdict(
        run_daily(warehouse, args.pages, args.date, rules, model, strict=args.strict)
    )


def _backfill(spark: SparkSession, args: Namespace) -> dict:
    """Backfill derived columns in existing rows."""
    warehouse = _open_warehouse(spark, args)
    rules = _load_rules(spark, args)
    if args.what == "new-postings":
        return {"updated": backfills.backfill_new_posting_counts(warehouse)}
    if args.what == "clean-skills":
        return asdict(backfills.reclean_stored_skills(warehouse, rules.aliases))
    backfill = (
        backfills.SKILLS_BACKFILL if args.what == "skills" else backfills.ROLE_BACKFILL
    )
    report = backfills.backfill_with_model(
        warehouse, backfill, rules, _build_model(spark, args)
    )
    return {
        "updated": report.updated,
        "failed": report.failed,
        "deferred": report.deferred,
    }


def _rebuild(spark: SparkSession, args: Namespace) -> dict:
    """Recompute all historical snapshots of the given type."""
    warehouse = _open_warehouse(spark, args)
    match args.what:
        case "demand":
            batch = history.replay_demand(warehouse)
        case "salaries":
            batch = history.replay_salaries(warehouse)
        case _:
            batch = history.restate_skills(warehouse, _load_rules(spark, args).aliases)
    return {"written": batch.row_count}


def _versions(spark: SparkSession, args: Namespace) -> dict:
    """Rebuild the version history of each posting from a flat feed."""
    arrivals_df = spark.read.schema(ARRIVALS.ddl).parquet(args.feed)
    return {
        "written": versions.rebuild_versions(
            _open_warehouse(spark, args), arrivals_df
        ).row_count
    }


def _stream(spark: SparkSession, args: Namespace) -> dict:
    """Process all new data since the stream's last run, then stop."""
    warehouse = _open_warehouse(spark, args)

    def create_table_source(spec: TableSpec) -> FileStreamSource:
        return FileStreamSource.following(
            warehouse.existing(spec), args.files_per_batch
        )

    def resolve_source(default_spec: TableSpec | None = None) -> FileStreamSource:
        if not (args.source or default_spec):
            raise SystemExit(f"the stream {args.what} needs --source")
        return (
            FileStreamSource(args.source, args.files_per_batch)
            if args.source
            else create_table_source(default_spec)
        )

    match args.what:
        case "postings":
            refresh.refresh_postings(
                warehouse,
                resolve_source(),
                _load_rules(spark, args),
                _build_model(spark, args),
            )
        case "new-postings":
            new_postings.track_new_postings(warehouse, resolve_source())
        case "spells":
            spells.track_listing_spells(warehouse, resolve_source())
        case "rate-limits":
            aggregates.track_rate_limits(warehouse, resolve_source(MODEL_CALLS))
        case "reply-delays":
            reply_join.track_reply_delays(
                warehouse, create_table_source(BRONZE), resolve_source(MODEL_CALLS)
            )
        case "weekly-skills":
            aggregates.track_weekly_skills(
                warehouse, resolve_source(BRONZE), _load_rules(spark, args).terms
            )
        case "salaries":
            aggregates.track_salaries(warehouse, resolve_source(SILVER))
    return {"caught_up": args.what}


def _compact(spark: SparkSession, args: Namespace) -> dict:
    """Compact a table's small batches into one."""
    table = _open_warehouse(spark, args).existing(_TABLES[args.table])
    sinks.compact(table)
    return {"folders_in_use": table.folders()}


def _query(spark: SparkSession, args: Namespace) -> None:
    """Show or save a report, or dry-run a job on a scratch copy."""
    query = QUERIES[args.name]
    options = dict(option.partition("=")[::2] for option in args.options)
    allowed_options = inspect.getfullargspec(query).kwonlyargs
    if not options.keys() <= set(allowed_options):
        raise SystemExit(
            f"the options of {args.name} are: {', '.join(allowed_options) or 'none'}"
        )
    result_df = query(spark, args.data, **options)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.rows, truncate=60)


def _list() -> None:
    """List the queries."""
    for name, query in sorted(QUERIES.items()):
        print(f"{name:32}{inspect.getdoc(query).splitlines()[0]}")


def _build_parent_parsers() -> tuple[ArgumentParser, ...]:
    warehouse_parser, model_parser, date_parser, strict_parser = (
        ArgumentParser(add_help=False) for _ in range(4)
    )
    warehouse_parser.add_argument(
        "--warehouse", required=True, help="the folder of the stored tables"
    )
    date_parser.add_argument(
        "--date",
        type=date.fromisoformat,
        default=utc_now().date(),
        help="default: today in UTC",
    )
    strict_parser.add_argument(
        "--strict", action="store_true", help="fail on the first bad page"
    )

    model_group = model_parser.add_mutually_exclusive_group()
    model_group.add_argument(
        "--model", nargs=2, metavar=("URL", "NAME"), help=f"key in ${MODEL_KEY_ENV_VAR}"
    )
    model_group.add_argument(
        "--replay", metavar="PATH", help="recorded calls to answer from instead"
    )
    model_parser.add_argument(
        "--workers", type=int, default=CONSERVATIVE_POLICY.workers
    )
    model_parser.add_argument(
        "--pace",
        type=float,
        default=CONSERVATIVE_POLICY.pace_s,
        help="seconds between calls",
    )
    model_parser.add_argument(
        "--requests-per-day", type=int, default=Quota.requests_per_day
    )
    model_parser.add_argument(
        "--tokens-per-minute", type=int, default=Quota.tokens_per_minute
    )
    return warehouse_parser, model_parser, date_parser, strict_parser


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="vacancymill", description="Job-market analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    warehouse_parser, model_parser, date_parser, strict_parser = _build_parent_parsers()

    def add_command(
        name: str, handler: Callable, *parents: ArgumentParser
    ) -> ArgumentParser:
        command = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        return command

    command = add_command("migrate", _migrate, warehouse_parser)
    command.add_argument(
        "--adopt", metavar="EXPORT", help="Parquet tables to start from"
    )

    command = add_command("import-table", _import_table, warehouse_parser)
    command.add_argument("table", choices=_TABLES)
    command.add_argument(
        "--jdbc-url", required=True, help=f"login in ${DATABASE_CREDENTIALS_ENV_VAR}"
    )
    command.add_argument(
        "--source-table", help="its name in the database, if that differs"
    )

    command = add_command("fetch", _fetch, strict_parser)
    command.add_argument("--url", required=True, help="with {country} and {page} in it")
    command.add_argument("--pages", required=True, help="the landing folder")
    command.add_argument("--countries", nargs="+", default=fetch.SearchGrid.countries)
    command.add_argument("--categories", nargs="+", default=fetch.SearchGrid.categories)
    command.add_argument("--pages-per-cell", type=int, default=1)

    source_group = add_command(
        "ingest", _ingest, warehouse_parser, strict_parser
    ).add_mutually_exclusive_group(required=True)
    source_group.add_argument("--pages", help="a landing folder of search pages")
    source_group.add_argument("--feed", help="Parquet files of the flat feed")

    add_command("enrich", _enrich, warehouse_parser, model_parser)
    add_command("reprocess", _reprocess, warehouse_parser)
    add_command("publish", _publish, warehouse_parser, date_parser)
    add_command(
        "daily", _daily, warehouse_parser, model_parser, date_parser, strict_parser
    ).add_argument("--pages", required=True)

    command = add_command("backfill", _backfill, warehouse_parser, model_parser)
    command.add_argument(
        "what", choices=["skills", "roles", "clean-skills", "new-postings"]
    )

    add_command("rebuild", _rebuild, warehouse_parser).add_argument(
        "what", choices=["demand", "salaries", "skills"]
    )
    add_command("versions", _versions, warehouse_parser).add_argument(
        "--feed", required=True
    )

    command = add_command("stream", _stream, warehouse_parser, model_parser)
    stream_names = (
        "postings new-postings spells rate-limits reply-delays weekly-skills salaries"
    )
    command.add_argument("what", choices=stream_names.split())
    command.add_argument(
        "--source", help="a folder of arriving files; default: the stored table"
    )
    command.add_argument("--files-per-batch", type=int)

    command = add_command("export", _export, warehouse_parser)
    command.add_argument(
        "--to", required=True, help="gets one folder <table>.parquet per table"
    )
    command.add_argument(
        "--tables", nargs="+", choices=_TABLES, default=[spec.name for spec in GOLD]
    )
    command.add_argument("--columns", nargs="+", default=(), help="default: all")

    add_command("compact", _compact, warehouse_parser).add_argument(
        "table", choices=_TABLES
    )

    command = add_command("query", _query)
    command.add_argument("name", choices=QUERIES, metavar="NAME")
    command.add_argument(
        "options", nargs="*", metavar="OPTION=VALUE", help="such as country=us"
    )
    command.add_argument("--data", required=True, help="a warehouse or an export")
    command.add_argument(
        "--output", help="a new folder for the whole result, as Parquet"
    )
    command.add_argument(
        "--rows", type=int, default=40, help="how many rows to show otherwise"
    )

    add_command("list", _list)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    if args.run is _list:
        _list()
        return
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("vacancymill").setLevel(logging.INFO)
    try:
        report = args.run(build_session(), args)
    except _EXPECTED_ERRORS as error:
        raise SystemExit(f"{type(error).__name__}: {error}") from error
    if report:
        print(json.dumps(report))

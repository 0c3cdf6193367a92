"""Versioned Parquet tables with staged writes and atomic commits.

Overwriting Parquet in place loses data if the job fails mid-write. Instead, Spark writes every
change to a new batch directory, and a small manifest, created last, lists the committed batches::

    <table>/batch-<id>/filed_on=<day>/part-*.parquet
    <table>/_versions/0000000007.json

A batch may overwrite whole date partitions of earlier batches, and reads are pruned to the
requested partitions that are still live. Small batches and adopted (external) Parquet data are
unpartitioned, so they are filtered by date instead until the table is compacted.

Files are never modified or deleted, so a failed job leaves the table unchanged and readers get
snapshot isolation. A table should have one writer at a time; a commit based on a stale version is
rejected.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Iterable, Mapping
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from functools import cached_property
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vacancymill.operators.frames import create_empty_df, union_all
from vacancymill.operators.keys import (
    KeyViolationError,
    SchemaMismatchError,
    any_null,
    enforce_schema,
)
from vacancymill.operators.staging import write_with_metrics
from vacancymill.schemas import TableSpec
from vacancymill.sources import files

# Partition date for all rows of a table that has no date column.
UNDATED_PARTITION_DATE = date(1970, 1, 1)

_PARTITION_COLUMN = "filed_on"
# Sentinel partition value for adopted rows with a null date. These rows are never overwritten.
_NO_PARTITION = ""
# Below this input size, a full scan of the batch is cheaper than partitioning it into small files.
_SMALL_BATCH_BYTES = 16 * 2**20


class ConcurrentModificationError(RuntimeError):
    """Another job committed to the table while a batch was being written. Retry the job."""


@dataclass(frozen=True)
class StagedBatch:
    """Rows staged against table version ``based_on``, invisible to readers until published."""

    table: Table
    folder: str
    row_count: int
    days: frozenset[date]
    based_on: int
    by_day: bool = False

    @cached_property
    def rows(self) -> DataFrame:
        return self.table.read_batches([self])


@dataclass(frozen=True)
class AppendEntry:
    """A directory committed as an append. ``days`` may be unknown for adopted data."""

    path: str
    days: frozenset[date] | None


@dataclass(frozen=True)
class _ManifestEntry:
    """Manifest entry for a data directory, which is date-partitioned only if ``by_day`` is set."""

    folder: str
    days: list[str] | None = None
    replaced_days: list[str] = field(default_factory=list)
    is_append: bool = True
    by_day: bool = False
    is_adopted: bool = False

    @property
    def is_live(self) -> bool:
        return self.days is None or not set(self.replaced_days).issuperset(self.days)

    @property
    def known_days(self) -> frozenset[date] | None:
        if self.days is None or _NO_PARTITION in self.days:
            return None
        return frozenset(map(date.fromisoformat, self.days))

    def live_among(self, days: set[str]) -> set[str]:
        candidate_days = days if self.days is None else days.intersection(self.days)
        return candidate_days.difference(self.replaced_days)

    def without(self, days: set[str]) -> _ManifestEntry:
        return replace(
            self, replaced_days=sorted([*self.replaced_days, *self.live_among(days)])
        )


@dataclass(frozen=True)
class _Manifest:
    number: int
    columns: list[str]
    listings: list[_ManifestEntry]
    progress: dict[str, int] = field(default_factory=dict)


def _to_iso_dates(days: Iterable[date]) -> set[str]:
    return {day.isoformat() for day in days}


def _build_manifest_entry(batch: StagedBatch, is_append: bool = True) -> _ManifestEntry:
    return _ManifestEntry(
        batch.folder, sorted(_to_iso_dates(batch.days)), [], is_append, batch.by_day
    )


class Table:
    """A versioned Parquet table with a declared schema.

    With ``starts_from``, a table that does not exist yet starts as a shallow clone of the table or
    Parquet data at that path. The source is read in place and never modified, so no data is copied.
    """

    def __init__(
        self,
        spark: SparkSession,
        spec: TableSpec,
        path: str,
        starts_from: str | None = None,
    ) -> None:
        self.spark = spark
        self.spec = spec
        self.path = path.rstrip("/")
        self._starts_from = starts_from
        self._day = (
            f"CAST({spec.dated_by} AS DATE)"
            if spec.dated_by
            else f"DATE '{UNDATED_PARTITION_DATE}'"
        )

    @property
    def day(self) -> Column:
        """The column expression for a row's partition date."""
        return F.expr(self._day)

    @property
    def version(self) -> int:
        """The latest committed version, or 0 if there are no commits."""
        file_name = files.get_last_file_name(
            self.spark, f"{self.path}/_versions/*.json"
        )
        return int(file_name.removesuffix(".json")) if file_name else 0

    @property
    def exists(self) -> bool:
        return bool(self._starts_from or self.version)

    def create(self) -> bool:
        """Create the table if it does not exist, and return whether it was created."""
        manifest = self._load()
        if manifest.number == 0:
            self._save(manifest)
        return manifest.number == 0

    def add_missing_columns(self) -> list[str]:
        """Add declared columns missing from the stored schema. They are null for existing rows."""
        manifest = self._load()
        missing = [name for name in self.spec.columns if name not in manifest.columns]
        if missing:
            self._save(replace(manifest, columns=manifest.columns + missing))
        return missing

    def check_layout(self) -> None:
        """Raise :class:`SchemaMismatchError` if the stored schema lacks any declared column."""
        self._load_checked()

    def may_hold(self, days: Collection[date]) -> bool:
        """Return False if the manifest shows that the table has no rows for any of ``days``."""
        return any(
            entry.live_among(_to_iso_dates(days)) for entry in self._load().listings
        )

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read the current snapshot, pruned to the partitions in ``days`` if given."""
        return self._scan(
            self._load_checked().listings, None if days is None else _to_iso_dates(days)
        )

    def read_batches(self, batches: Iterable[StagedBatch]) -> DataFrame:
        """Read the given batches, staged or committed, in a single scan."""
        return self._scan([_build_manifest_entry(batch) for batch in batches])

    def last_day(self) -> date | None:
        """Return the latest non-empty partition date. Only adopted data requires a scan."""
        entries = map(self._with_days, self._load().listings)
        days = (day for entry in entries for day in entry.live_among(set(entry.days)))
        latest = max(days, default=_NO_PARTITION)
        return date.fromisoformat(latest) if latest else None

    def days_of(self, rows: DataFrame) -> set[date]:
        """Collect the distinct partition dates of ``rows``. Low cardinality keeps the set small."""
        return set(rows.agg(F.collect_set(self.day)).first()[0])

    def write(self, rows: DataFrame, regroup: bool = False) -> StagedBatch:
        """Stage ``rows`` in a new batch directory, partitioned by date unless the input is small.

        ``regroup`` forces partitioning and rebalances the rows first to produce evenly sized files.
        """
        batch_dir = f"batch-{uuid4().hex}"
        version = self.version
        output_df = enforce_schema(rows, self.spec)
        if by_day := regroup or files.estimate_input_bytes(rows) >= _SMALL_BATCH_BYTES:
            output_df = output_df.withColumn(_PARTITION_COLUMN, self.day)
        metrics = write_with_metrics(
            output_df.hint("rebalance", _PARTITION_COLUMN) if regroup else output_df,
            f"{self.path}/{batch_dir}",
            _PARTITION_COLUMN if by_day else None,
            days=F.collect_set(self.day),
            incomplete=F.count_if(any_null(self.spec.required)),
        )
        if metrics["incomplete"]:
            raise KeyViolationError(
                f"{self.spec.name}: null in one of {self.spec.required}"
            )
        days = frozenset(metrics["days"])
        return StagedBatch(self, batch_dir, metrics["row_count"], days, version, by_day)

    def empty_batch(self) -> StagedBatch:
        """Return an empty batch for a job that has nothing to write."""
        return StagedBatch(self, "", 0, frozenset(), self.version)

    def publish(
        self,
        *batches: StagedBatch,
        replacing: Collection[date] = (),
        progress: Mapping[str, int] | None = None,
    ) -> None:
        """Atomically drop the date partitions in ``replacing`` and commit ``batches``.

        ``progress`` is recorded in the same commit, so a job can tell what it has processed.
        """
        manifest = self._load_checked()
        if any(batch.based_on != manifest.number for batch in batches):
            raise ConcurrentModificationError(self.path)

        # Discovering the dates in adopted data needs a scan, only worthwhile for a large rewrite.
        existing_entries, replaced_days = manifest.listings, _to_iso_dates(replacing)
        if replaced_days and any(batch.by_day for batch in batches):
            existing_entries = map(self._with_days, existing_entries)
        existing_entries = (entry.without(replaced_days) for entry in existing_entries)
        entries = [
            entry for entry in existing_entries if entry.is_live or entry.is_append
        ]
        entries += [
            _build_manifest_entry(batch, not replacing)
            for batch in batches
            if batch.row_count
        ]
        new_progress = manifest.progress | dict(progress or {})
        if manifest.number == 0 or (entries, new_progress) != (
            manifest.listings,
            manifest.progress,
        ):
            self._save(replace(manifest, listings=entries, progress=new_progress))

    def progress_of(self, writer_id: str) -> int | None:
        """Return the last progress marker committed by ``writer_id``, if any."""
        return self._load().progress.get(writer_id)

    def appends(self) -> list[AppendEntry]:
        """Return the full append history, oldest first, for incremental consumers."""
        entries = self._load().listings
        return [
            AppendEntry(self._resolve(entry), entry.known_days)
            for entry in entries
            if entry.is_append
        ]

    def folders(self) -> list[str]:
        """Return the live data directories.

        Other batch directories contain superseded or uncommitted writes. They can be deleted once
        active readers have finished and downstream streaming jobs have caught up.
        """
        return [
            self._resolve(entry) for entry in self._load().listings if entry.is_live
        ]

    def _among(self, days: Collection[str]) -> Column:
        if not days:
            return F.lit(False)
        # On a DATE column, the range predicate lets Parquet skip row groups; the IN list does not.
        literals = [f"DATE '{day}'" for day in sorted(days)]
        range_predicate = (
            f"{self._day} >= {literals[0]} AND {self._day} <= {literals[-1]}"
        )
        return F.expr(f"{range_predicate} AND {self._day} IN ({', '.join(literals)})")

    def _resolve(self, entry: _ManifestEntry) -> str:
        return entry.folder if "/" in entry.folder else f"{self.path}/{entry.folder}"

    def _parquet(self, paths: list[str]) -> DataFrame:
        return self.spark.read.schema(self.spec.ddl).parquet(*paths)

    def _with_days(self, entry: _ManifestEntry) -> _ManifestEntry:
        """Discover the dates in adopted data, so it can be skipped once all are overwritten."""
        if entry.days is not None:
            return entry
        days_agg = F.collect_set(
            F.coalesce(self.day.cast("string"), F.lit(_NO_PARTITION))
        )
        days = self._parquet([self._resolve(entry)]).agg(days_agg).collect()[0][0]
        return replace(entry, days=sorted(days), is_adopted=True)

    def _scan(
        self, entries: list[_ManifestEntry], days: set[str] | None = None
    ) -> DataFrame:
        """Union one scan of all fully selected paths with a filtered scan of each other path."""
        unfiltered_paths, scans = [], []
        for entry in entries:
            path = self._resolve(entry)
            selected_days = entry.live_among(
                {*(entry.days or ())} if days is None else days
            )
            if entry.by_day:
                unfiltered_paths += [
                    f"{path}/{_PARTITION_COLUMN}={day}" for day in sorted(selected_days)
                ]
            elif (
                selected_days
                and sorted(selected_days) == entry.days
                and not entry.is_adopted
            ):
                unfiltered_paths.append(path)
            elif days is None and entry.is_live:
                is_replaced = F.equal_null(
                    self._among(entry.replaced_days), F.lit(True)
                )
                scans.append(self._parquet([path]).where(~is_replaced))
            elif selected_days:
                scans.append(self._parquet([path]).where(self._among(selected_days)))
        if unfiltered_paths:
            reader = self.spark.read.schema(self.spec.ddl)
            scans.append(reader.parquet(*unfiltered_paths, recursiveFileLookup=True))
        return union_all(scans) if scans else create_empty_df(self.spark, self.spec.ddl)

    def _version_file(self, version: int) -> str:
        return f"{self.path}/_versions/{version:010d}.json"

    def _load(self) -> _Manifest:
        if version := self.version:
            payload = json.loads(
                files.read_text(self.spark, self._version_file(version))
            )
            entries = [_ManifestEntry(**entry) for entry in payload.pop("listings")]
            return _Manifest(listings=entries, **payload)
        if not self._starts_from:
            return _Manifest(0, self.spec.columns, [])

        source = Table(
            self.spark, self.spec, files.qualify_path(self.spark, self._starts_from)
        )
        if not source.version:
            return _Manifest(0, self.spec.columns, [_ManifestEntry(source.path)])
        source_manifest = source._load()
        entries = [
            replace(entry, folder=source._resolve(entry))
            for entry in source_manifest.listings
        ]
        return replace(source_manifest, number=0, listings=entries)

    def _load_checked(self) -> _Manifest:
        manifest = self._load()
        if missing := [
            name for name in self.spec.columns if name not in manifest.columns
        ]:
            raise SchemaMismatchError(
                f"{self.path} lacks {missing}; migrate the table first"
            )
        return manifest

    def _save(self, manifest: _Manifest) -> None:
        next_manifest = replace(manifest, number=manifest.number + 1)
        path = self._version_file(next_manifest.number)
        files.create_text_file_atomically(
            self.spark, path, json.dumps(asdict(next_manifest))
        )

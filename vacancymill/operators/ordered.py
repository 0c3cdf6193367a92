"""Skew-resistant window functions for groups that are too large for one task.

Spark evaluates each window partition in a single task, so a hot key with a third of the rows
stalls the whole job. :class:`OrderedGroups` splits large groups into contiguous slices at sampled
boundaries. Each window function runs within the slices and is then corrected using one summary
row per slice, which gives exactly the same result as a regular window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from vacancymill.functions.base import ColumnOrName, alias_columns
from vacancymill.functions.measures import coalesce_zero
from vacancymill.operators.frames import join_null_safe
from vacancymill.operators.staging import materialize_with_metrics

# Session config key for the minimum average number of rows per slice.
MIN_SLICE_ROWS = "spark.vacancymill.minSliceRows"
_DEFAULT_MIN_SLICE_ROWS = 20_000

_CUTS_PER_SHUFFLE_PARTITION = 8
_MAX_SLICE_BOUNDARIES = 2**16


@dataclass(frozen=True)
class WindowMeasure:
    """A window function decomposed for per-slice evaluation.

    ``within`` evaluates the function over the row's own slice. ``summary`` aggregates a slice to
    one value, given the sort key. ``outside`` computes the other slices' contribution from the
    summaries, and ``merge`` combines that correction with the ``within`` result.
    """

    within: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    outside: Callable[[Column, WindowSpec], Column]
    merge: Callable[[Column, Column], Column]
    backwards: bool = False


def _add(own: Column, other: Column) -> Column:
    return own + coalesce_zero(other)


def _running_measure(
    aggregate: Callable[[ColumnOrName], Column],
    value: ColumnOrName,
    merge: Callable[[Column, Column], Column],
) -> WindowMeasure:
    start = Window.unboundedPreceding
    return WindowMeasure(
        within=lambda window: aggregate(value).over(window.rowsBetween(start, 0)),
        summary=lambda _: aggregate(value),
        outside=lambda summary, window: aggregate(summary).over(
            window.rowsBetween(start, -1)
        ),
        merge=merge,
    )


def running_sum(value: ColumnOrName) -> WindowMeasure:
    """Compute the cumulative sum of a non-null value, up to and including the current row."""
    return _running_measure(F.sum, value, _add)


def row_number() -> WindowMeasure:
    """Number the rows in each group, starting at 1."""
    return running_sum(F.lit(1))


def running_max(value: ColumnOrName) -> WindowMeasure:
    """Compute the maximum from the group's first row through the current row."""
    return _running_measure(F.max, value, F.greatest)


def remaining_min(value: ColumnOrName) -> WindowMeasure:
    """Compute the minimum from the current row through the group's last row."""
    return replace(_running_measure(F.min, value, F.least), backwards=True)


def group_sum(value: ColumnOrName) -> WindowMeasure:
    """Compute the sum of a non-null value over the whole group."""
    unbounded_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    return WindowMeasure(
        within=lambda window: F.sum(value).over(window.rowsBetween(*unbounded_frame)),
        summary=lambda _: F.sum(value),
        outside=lambda own, window: F.sum(own).over(
            window.rowsBetween(*unbounded_frame)
        )
        - own,
        merge=_add,
    )


def previous_row(*columns: str) -> WindowMeasure:
    """Get the previous row's ``columns`` as a struct, or null on a group's first row."""
    row = F.struct(*columns)
    return WindowMeasure(
        within=lambda window: F.lag(row).over(window),
        summary=lambda sort_key: F.max_by(row, sort_key),
        outside=lambda summary, window: F.lag(summary).over(window),
        merge=F.coalesce,
    )


def next_row(*columns: str) -> WindowMeasure:
    """Get the next row's ``columns`` as a struct, or null on a group's last row."""
    row = F.struct(*columns)
    return WindowMeasure(
        within=lambda window: F.lead(row).over(window),
        summary=lambda sort_key: F.min_by(row, sort_key),
        outside=lambda summary, window: F.lead(summary).over(window),
        merge=F.coalesce,
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted ascending by ``order``, which must have no ties.

    If ``keys`` is empty, all rows form a single group.
    """

    _rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    is_sliced: bool

    @classmethod
    def of(
        cls, rows: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> OrderedGroups:
        """Materialize ``rows`` and slice large groups. Prune unneeded columns before calling."""
        conf = rows.sparkSession.conf
        if not keys:
            rows = rows.withColumn("_whole", F.lit(0))
            keys = ["_whole"]
        materialized_df, metrics = materialize_with_metrics(rows)
        boundary_count = min(
            metrics["row_count"]
            // int(conf.get(MIN_SLICE_ROWS, str(_DEFAULT_MIN_SLICE_ROWS))),
            _CUTS_PER_SHUFFLE_PARTITION * int(conf.get("spark.sql.shuffle.partitions")),
            _MAX_SLICE_BOUNDARIES,
        )
        if boundary_count < 2:
            return cls(materialized_df, keys, order, is_sliced=False)
        sliced_df = _assign_slices(
            materialized_df, keys, order, boundary_count, metrics["row_count"]
        )
        return cls(sliced_df, keys, order, is_sliced=True)

    @property
    def rows(self) -> DataFrame:
        return self._rows.drop("_slice", "_is_cut", "_whole")

    @property
    def _scope(self) -> list[str]:
        # Partitioning by ``_is_cut`` lets Spark push filters on it below the window.
        return [*self.keys, "_is_cut", "_slice"] if self.is_sliced else list(self.keys)

    def slice_sizes(self) -> DataFrame:
        """Return the row ``count`` of each window partition, for diagnosing skew."""
        return self._rows.groupBy(self._scope).count()

    def where(self, condition: Column) -> OrderedGroups:
        return replace(self, _rows=self._rows.where(condition))

    def with_measures(self, **measures: WindowMeasure) -> OrderedGroups:
        """Add one column for each measure."""
        partition_columns = self._scope
        partial_columns = {
            name: measure.within(
                _build_window_spec(partition_columns, self.order, measure.backwards)
            )
            for name, measure in measures.items()
        }
        df = self._rows.withColumns(partial_columns)
        if self.is_sliced:
            # Safe to broadcast: at most two rows per boundary, and the boundary count is capped.
            df = join_null_safe(
                df, F.broadcast(self._corrections(measures)), partition_columns, "left"
            )
            corrected_columns = {
                name: measure.merge(F.col(name), F.col(f"_outside.{name}"))
                for name, measure in measures.items()
            }
            df = df.withColumns(corrected_columns).drop("_outside")
        return replace(self, _rows=df)

    def _corrections(self, measures: dict[str, WindowMeasure]) -> DataFrame:
        sort_key = F.struct(*self.order)
        summaries, corrections = {}, {}
        for name, measure in measures.items():
            cross_slice_window = _build_window_spec(
                self.keys, ["_slice"], measure.backwards
            )
            summaries[name] = measure.summary(sort_key)
            corrections[name] = measure.outside(F.col(name), cross_slice_window)
        return (
            self._rows.where("_is_cut")
            .groupBy(self._scope)
            .agg(*alias_columns(summaries))
            .select(
                *self._scope, F.struct(*alias_columns(corrections)).alias("_outside")
            )
        )


def _build_window_spec(
    scope: Sequence[str], order: Sequence[str], backwards: bool
) -> WindowSpec:
    return Window.partitionBy(*scope).orderBy(
        *map(F.desc if backwards else F.asc, order)
    )


def _assign_slices(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    boundary_count: int,
    row_count: int,
) -> DataFrame:
    """Assign each row a slice index: the number of boundaries in its group at or before it.

    About ``boundary_count`` rows are sampled by hash as boundaries, so each group gets a share
    proportional to its size and the sample is stable across task retries. Boundaries only affect
    load balancing, never the results.
    """
    sort_key = F.struct(*order)
    row_hash = F.xxhash64(*keys, *order)
    max_boundaries = 2 * boundary_count
    boundaries_df = (
        rows.where(row_hash <= -(2**63) + (2**64 - 1) * boundary_count // row_count)
        .orderBy(row_hash, *keys, *order)
        .limit(max_boundaries)
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list(sort_key)).alias("_cuts"))
    )
    rows = join_null_safe(rows, F.broadcast(boundaries_df), keys, "left").withColumn(
        "_slice", F.lit(0)
    )

    # Binary search over the boundaries, unrolled into one projection per bit.
    for bit in reversed(range(max_boundaries.bit_length())):
        candidate_slice = F.col("_slice") + 2**bit
        is_at_or_after_boundary = F.try_element_at("_cuts", candidate_slice) <= sort_key
        rows = rows.withColumn(
            "_slice",
            F.when(is_at_or_after_boundary, candidate_slice).otherwise(F.col("_slice")),
        )
    # The optimizer traces a join key back through projections, which triples its work with every
    # bit. A generator acts as a barrier to this tracing.
    rows = rows.withColumn("_slice", F.explode(F.array("_slice")))
    return rows.withColumn("_is_cut", F.isnotnull("_cuts")).drop("_cuts")

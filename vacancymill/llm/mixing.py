"""Mixes sources to target weights with hash thresholds, without sorting or shuffling any text.

Every document has a deterministic sampling hash (``draw``). A source sampled at 1.3 times its size
contributes each document once, plus a second copy of those whose hash is below a threshold. The
threshold comes from a histogram of token counts by source and hash prefix. Only the bucket where
the budget is reached is refined, on the next hash bits, until it contains a single document.

The hash does not depend on the budget, so the mix for a small budget is a subset of any larger one.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vacancymill.functions.base import ColumnOrName, as_column
from vacancymill.llm.batches import map_texts, sum_segments, utf8_bytes
from vacancymill.llm.selection import unique_column_name
from vacancymill.operators import ordered
from vacancymill.operators.frames import join_null_safe, union_all
from vacancymill.operators.staging import materialize, materialize_with_metrics

# Takes one row per ``source`` with its ``source_size`` and adds a ``weight`` column.
WeightFunction = Callable[[DataFrame], DataFrame]

_SAMPLE_HASH_BITS = 60
_BUCKET_BITS = 10


def word_count(text: ColumnOrName) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""

    def count_words(texts: pa.Array) -> pa.Array:
        data, offsets = utf8_bytes(texts)
        in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        is_word_start = in_word.copy()
        is_word_start[1:] &= ~in_word[:-1]
        text_starts = offsets[offsets < len(data)]
        is_word_start[text_starts] = in_word[text_starts]
        return pa.array(sum_segments(is_word_start, offsets))

    return map_texts(text, count_words, "long")


def cyclic_weights(weights: Sequence[float]) -> WeightFunction:
    """Assign ``weights`` round-robin to the sources in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        with_sort_keys = sources.selectExpr(
            "*", "isnull(source) AS unnamed", "nvl(source, '') AS name"
        )
        ranked = ordered.OrderedGroups.of(with_sort_keys, [], ["unnamed", "name"])
        ranked = ranked.with_measures(place=ordered.row_number()).rows
        weight_index = ((F.col("place") - 1) % len(weights)).cast("int")
        weight = F.get(F.lit([float(weight) for weight in weights]), weight_index)
        return ranked.select(*sources.columns, weight.alias("weight"))

    return assign_weights


def explicit_weights(weights: DataFrame) -> WeightFunction:
    """Look up weights in rows of ``source`` and ``weight``. Unlisted sources get weight 0."""
    source_weights = weights.groupBy("source").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    return lambda sources: join_null_safe(
        sources, source_weights, ["source"], "left"
    ).fillna(0, "weight")


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for a data mix.

    ``thresholds`` holds, per ``source`` and ``budget``: ``source_size``, ``target``, the number of
    full ``epochs``, and the hash ``threshold`` below which a document gets one extra copy.
    """

    sized: DataFrame
    thresholds: DataFrame
    budgets: tuple[float, ...]
    source: Column
    draw: Column

    def allocation(self) -> DataFrame:
        """Return ``id``, ``size``, ``copies``, ``taken`` and the target per row and budget."""
        joined = join_null_safe(self.sized, self.thresholds, ["source"])
        copies_expr = "epochs + int(draw < threshold)"
        return joined.selectExpr(
            *("id", "source", "budget", "size", "source_size", "target"),
            f"{copies_expr} AS copies",
            f"size * ({copies_expr}) AS taken",
        )

    def take(self, docs: DataFrame, budget: float) -> DataFrame:
        """Return the documents sampled for ``budget``, with all columns and one row per copy."""
        if budget not in self.budgets:
            raise ValueError(
                f"the mix was planned for the budgets {self.budgets}, not {budget}"
            )
        plan_column = unique_column_name(docs, "plan")
        plans = self.thresholds.where(F.col("budget") == budget).select(
            F.struct("*").alias(plan_column)
        )
        plan = F.col(plan_column)
        copies = plan["epochs"] + (self.draw < plan["threshold"]).cast("int")
        joined = docs.join(plans, self.source.eqNullSafe(plan["source"]))
        repeats = F.explode(F.array_repeat(F.lit(True), copies.cast("int")))
        return joined.withColumn(plan_column, repeats).drop(plan_column)


def plan_mix(
    docs: DataFrame,
    weight_fn: WeightFunction,
    budgets: Sequence[float] = (1.0,),
    max_epochs: float = 2,
    size: ColumnOrName | None = None,
    seed: int = 0,
    id_column: str = "doc_id",
    source_column: str = "source",
) -> MixPlan:
    """Plan one mix per budget, each a multiple of the total ``size`` (default: words of ``text``).

    Each budget is split across sources by weight. A source is capped at ``max_epochs`` times its
    size, and the excess is redistributed to the others by weight. Each source's sampled size is
    within half a document of its target.

    A null source is treated as a regular source. A null text or size counts as 0, and a source of
    size 0 is not sampled. Rows with the same id, including null, share a hash and are sampled
    together. Other columns are ignored, and empty input produces an empty mix.
    """
    size = word_count("text") if size is None else as_column(size)
    source = F.col(source_column).cast("string")
    sample_hash = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), id_column), 64 - _SAMPLE_HASH_BITS
    )
    doc_sizes, metrics = materialize_with_metrics(
        docs.select(
            F.col(id_column).alias("id"),
            source.alias("source"),
            sample_hash.alias("draw"),
            F.greatest(size.cast("long"), F.lit(0)).alias("size"),
        ),
        total=F.sum("size"),
    )
    sources = materialize(
        weight_fn(doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size")))
    )
    budgets = tuple(dict.fromkeys(map(float, budgets)))
    targets = union_all(
        _allocate_targets(
            sources, budget * (metrics["total"] or 0), max_epochs
        ).withColumn("budget", F.lit(budget))
        for budget in budgets
    )
    return MixPlan(
        doc_sizes, _find_thresholds(doc_sizes, targets), budgets, source, sample_hash
    )


def _allocate_targets(
    sources: DataFrame, token_budget: float, max_epochs: float
) -> DataFrame:
    """Add each source's ``target``, allocating ``token_budget`` by weighted water-filling."""
    cap = F.col("source_size") * float(max_epochs)
    weight = F.col("weight")
    tokens_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = (weight > 0) & (weight * tokens_per_weight >= cap)
        num_capped, capped_tokens, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return sources.withColumn(
                "target", F.least(cap, weight * tokens_per_weight)
            ).drop("weight")
        tokens_per_weight = max(
            tokens_per_weight, (token_budget - (capped_tokens or 0)) / uncapped_weight
        )
        prev_num_capped = num_capped


def _find_thresholds(doc_sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Find each source's threshold by refining its boundary bucket, ten hash bits at a time.

    In each iteration, ``threshold`` is the start of the boundary bucket, and ``missing`` is the
    budget remaining after the documents below it are counted.
    """
    plan_columns = ["source", "budget", "source_size", "target", "epochs"]
    targets = targets.selectExpr(
        "*", "nvl(floor(try_divide(target, source_size)), 0) AS epochs"
    )
    state = targets.selectExpr(
        *plan_columns, "0L AS threshold", "target - epochs * source_size AS missing"
    )
    state = state.withColumn("is_open", F.col("missing") > 0)
    bucket_window = Window.partitionBy("source", "budget").orderBy("start")
    resolved_dfs = []
    for suffix_bits in range(_SAMPLE_HASH_BITS, 0, -_BUCKET_BITS):
        resolved_dfs.append(state.where("NOT is_open"))
        boundary_docs = doc_sizes.withColumn("threshold", _bucket_start(suffix_bits))
        boundary_docs = join_null_safe(
            boundary_docs, state.where("is_open"), ["source", "threshold"]
        )
        histogram = boundary_docs.groupBy(
            *plan_columns,
            "missing",
            _bucket_start(suffix_bits - _BUCKET_BITS).alias("start"),
        ).agg(
            F.expr("sum(size) tokens"),
            F.expr("min(draw) lowest"),
            F.expr("max(draw) highest"),
        )
        preceding_tokens = F.sum("tokens").over(bucket_window) - F.col("tokens")
        buckets = histogram.withColumn("missing", F.col("missing") - preceding_tokens)
        state, metrics = materialize_with_metrics(
            buckets.where("missing > 0 AND missing <= tokens").selectExpr(
                *plan_columns,
                "if(lowest < highest, start, lowest + int(2 * missing >= tokens)) AS threshold",
                "missing",
                "lowest < highest AS is_open",
            ),
            any_open=F.bool_or("is_open"),
        )
        if not metrics["any_open"]:
            break
    return materialize(
        union_all([*resolved_dfs, state]).select(*plan_columns, "threshold")
    )


def _bucket_start(suffix_bits: int) -> Column:
    return F.shiftleft(F.shiftright("draw", suffix_bits), suffix_bits)

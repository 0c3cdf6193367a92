"""Approximate nearest neighbor search by Jaccard similarity, with a measured quality target."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacancymill.operators.frames import top_n_per_key
from vacancymill.operators.ordered import OrderedGroups, row_number
from vacancymill.operators.staging import materialize, materialize_with_metrics
from vacancymill.operators.workers import register_module_by_value

register_module_by_value(__name__)

_SORT_KEY_LENGTH = 8
_MATRIX_COLUMNS = 4096
_STANDARD_ERRORS = 3
# The number of orderings doubles each round, up to this limit.
_MAX_ORDERINGS_PER_ROUND = 16
_MAX_ORDERINGS = 4096


def _intersection_counts(sets: pa.ListArray) -> np.ndarray:
    """Return a square matrix of pairwise set intersection sizes."""
    row_indices = sets.value_parent_indices().to_numpy()
    _, item_ids, item_counts = np.unique(
        sets.flatten().to_numpy(), return_inverse=True, return_counts=True
    )
    is_shared = item_counts > 1
    shared_mask = is_shared[item_ids]
    row_indices = row_indices[shared_mask]
    column_indices = (np.cumsum(is_shared) - 1)[item_ids[shared_mask]]

    intersections = np.zeros((len(sets), len(sets)))
    shared_item_count = int(is_shared.sum())
    for start in range(0, shared_item_count, _MATRIX_COLUMNS):
        incidence_matrix = np.zeros(
            (len(sets), min(_MATRIX_COLUMNS, shared_item_count - start)), np.float32
        )
        in_chunk = (column_indices >= start) & (
            column_indices < start + _MATRIX_COLUMNS
        )
        incidence_matrix[row_indices[in_chunk], column_indices[in_chunk] - start] = 1
        intersections += incidence_matrix @ incidence_matrix.T
    return intersections


def _top_k_in_block(k: int, block: pa.Table) -> pa.Table:
    """Return the exact top ``k`` neighbors in a block for each query set (flagged by ``asks``)."""
    block = block.sort_by("owner")
    intersections = _intersection_counts(block["items"].combine_chunks())
    sizes = block["size"].to_numpy()
    similarity = intersections / (np.add.outer(sizes, sizes) - intersections)
    np.fill_diagonal(similarity, 0)
    similarity[~block["asks"].to_numpy()] = 0

    top_k_indices = np.argsort(-similarity, axis=1, kind="stable")[:, :k]
    owner_indices, ranks = np.nonzero(
        np.take_along_axis(similarity, top_k_indices, axis=1)
    )
    neighbor_indices = top_k_indices[owner_indices, ranks]
    return pa.table(
        {
            "owner": block["owner"].take(owner_indices),
            "neighbor": block["owner"].take(neighbor_indices),
            "similarity": similarity[owner_indices, neighbor_indices],
        }
    )


def _search_blocks(blocks_df: DataFrame, k: int) -> DataFrame:
    def search_block(block: pa.Table) -> pa.Table:
        return _top_k_in_block(k, block)

    grouped = blocks_df.select("block", "owner", "size", "items", "asks").groupBy(
        "block"
    )
    return grouped.applyInArrow(
        search_block, "owner string, neighbor string, similarity double"
    )


def _merge_top_k(candidates_df: DataFrame, k: int) -> DataFrame:
    order_by = [F.desc("similarity"), "neighbor"]
    return materialize(
        top_n_per_key(candidates_df.distinct(), ["owner"], order_by, k, "neighbor_rank")
    )


def _build_minhash_blocks(
    sets_df: DataFrame, orderings: range, block_size: int
) -> DataFrame:
    """For each ordering, sort the sets by MinHash key and split them into fixed-size blocks."""
    hashes_sql = "transform(items, item -> xxhash64(item, ordering))"
    orderings_sql = f"explode(sequence({orderings[0]}, {orderings[-1]})) AS ordering"
    sort_keys_df = sets_df.selectExpr("owner", "items", orderings_sql).selectExpr(
        "owner",
        "ordering",
        f"slice(sort_array({hashes_sql}), 1, {_SORT_KEY_LENGTH}) AS sort_key",
    )
    ordered_groups = OrderedGroups.of(sort_keys_df, ["ordering"], ["sort_key", "owner"])
    assignments_df = ordered_groups.with_measures(place=row_number()).rows.selectExpr(
        "owner",
        f"struct(ordering, (place - 1) DIV {block_size}) AS block",
        "true AS asks",
    )
    return assignments_df.join(sets_df, "owner")


def _exact_similarity_sums(
    sets_df: DataFrame, k: int, probe_count: int, block_count: int
) -> DataFrame:
    """Compute exact top-k similarity sums (``best``) by brute force for hash-sampled probe sets."""
    probes_df = materialize(
        sets_df.orderBy(F.xxhash64("owner"), "owner").limit(probe_count)
    )
    all_blocks_sql = f"explode(sequence(0, {block_count - 1})) AS block"
    non_probes_df = sets_df.join(probes_df, "owner", "left_anti")
    blocks_df = non_probes_df.selectExpr(
        "*", f"pmod(hash(owner), {block_count}) AS block", "false AS asks"
    )
    candidates_df = _search_blocks(
        blocks_df.unionByName(
            probes_df.selectExpr("*", all_blocks_sql, "true AS asks")
        ),
        k,
    )
    return (
        _merge_top_k(candidates_df, k)
        .groupBy("owner")
        .agg(F.sum("similarity").alias("best"))
    )


def _quality_lower_bound(neighbors_df: DataFrame, exact_sums_df: DataFrame) -> float:
    """Return the probes' ratio of approximate to exact similarity, minus a sampling margin."""
    approx_sums_df = neighbors_df.groupBy("owner").agg(F.sum("similarity").alias("got"))
    probe_sums = (
        exact_sums_df.join(approx_sums_df, "owner", "left")
        .selectExpr("best", "nvl(got, 0)")
        .collect()
    )
    if not probe_sums:
        return 1.0
    exact, approx = np.array(probe_sums).T
    ratio = approx.sum() / exact.sum()
    return (
        ratio - _STANDARD_ERRORS * np.linalg.norm(approx - ratio * exact) / exact.sum()
    )


def find_nearest_sets(
    members_df: DataFrame,
    k: int,
    min_size: int = 1,
    quality: float = 0.9,
    block_size: int = 1024,
    probe_count: int = 256,
) -> DataFrame:
    """Find up to ``k`` nearest neighbors for each set with at least ``min_size`` items.

    ``members_df`` has the string columns ``owner`` and ``item``. The result has ``owner``,
    ``neighbor``, ``similarity`` and ``neighbor_rank``. Similarities are exact and use full sets.

    Sorting by MinHash values puts similar sets near each other (Bawa et al., "LSH Forest", 2005).
    Blocks are assigned by row number, so their size is fixed even if most sets are identical. More
    orderings are searched until the total similarity reaches ``quality`` times that of the exact
    neighbors, as estimated by a brute-force search for ``probe_count`` sampled sets.
    """
    members_df = materialize(
        members_df.select("owner", F.xxhash64("item").alias("item")).distinct()
    )
    # Items unique to one set count toward its size but do not need to be shuffled with it.
    shared_items_df = materialize(members_df.groupBy("item").count().where("count > 1"))
    sets_df, metrics = materialize_with_metrics(
        members_df.join(shared_items_df, "item", "left")
        .groupBy("owner")
        .agg(
            F.expr("count(*) AS size"),
            F.expr("collect_list(if(count > 1, item, NULL)) AS items"),
        )
        .where(f"size >= {min_size} AND size(items) > 0")
    )
    exact_sums_df = _exact_similarity_sums(
        sets_df, k, probe_count, metrics["row_count"] // block_size + 1
    )

    neighbors_df, orderings_searched = None, 0
    while orderings_searched < _MAX_ORDERINGS:
        orderings = range(
            orderings_searched,
            orderings_searched + min(orderings_searched + 1, _MAX_ORDERINGS_PER_ROUND),
        )
        candidates_df = _search_blocks(
            _build_minhash_blocks(sets_df, orderings, block_size), k
        )
        neighbors_df = _merge_top_k(
            (
                candidates_df.union(neighbors_df.drop("neighbor_rank"))
                if orderings_searched
                else candidates_df
            ),
            k,
        )
        orderings_searched = orderings.stop
        if _quality_lower_bound(neighbors_df, exact_sums_df) >= quality:
            return neighbors_df
    raise RuntimeError(
        f"{orderings_searched} orderings fall short of {quality:.0%}; use larger blocks"
    )

"""Clusters documents by verifying the similarity of candidates that share a hash bucket.

The result matches an all-pairs comparison within each bucket, but pairs are never materialized
and no bucket has to fit in a single task:

1. Each document is compared with the two leaders it shares the most buckets with. This links most
   of a near-duplicate group, however large, at a cost that is linear in its size.
2. Buckets that still contain several clusters are resolved exactly. Documents outside a bucket's
   largest cluster are compared with the rest of the bucket, in tiles of bounded size.

A task emits only edges that merge two clusters, so it never emits more edges than it has documents.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacancymill.llm.batches import sanitize_text
from vacancymill.llm.bookkeeping import coalesce_for_write, stage_coalesced
from vacancymill.llm.selection import filter_by_ids
from vacancymill.operators.frames import top_n_per_key
from vacancymill.operators.graph import connected_components
from vacancymill.operators.staging import materialize, materialize_with_metrics

# Takes a tile's texts and returns a function mapping (probe index, candidate indices) to a mask
# of the candidates that are similar to the probe.
Matcher = Callable[[pa.Array], Callable[[int, np.ndarray], np.ndarray]]

_MAX_LEADERS_PER_DOC = 2


@dataclass(frozen=True)
class TaskSizes:
    """Settings for partitioning work into tasks. They do not affect results.

    A tile holds two blocks of text of about ``block_bytes`` each.
    """

    block_bytes: int = 2 * 2**20
    links_per_task: int = 1_000_000


@dataclass(frozen=True)
class SimilarityMethod:
    """Candidate generation and verification functions for a text similarity measure.

    ``sketch`` returns a struct of a text's ``size``, a ``digest`` shared only by equivalent texts,
    and its ``buckets``; a text of size 0 matches nothing. ``matcher`` runs the exact comparison.
    ``linkable`` optionally prunes rows of ``id``, ``label`` and ``text`` to the ids that could
    still match a text with a different label.
    """

    sketch: Callable[[Column], Column]
    matcher: Matcher
    linkable: Callable[[DataFrame], DataFrame] | None = None


def cluster_similar_documents(
    docs: DataFrame, similarity: SimilarityMethod, sizes: TaskSizes
) -> DataFrame:
    """Return ``id``, ``size`` and ``label`` (the cluster's smallest id) per ``(id, text)`` row.

    Rows with the same id belong to the same cluster. A row with a null id gets a null label.
    """
    sketches = materialize(
        docs.select("id", similarity.sketch(F.col("text")).alias("sketch")).selectExpr(
            "id",
            "sketch.size",
            "if(id IS NOT NULL AND sketch.size > 0, sketch.digest, NULL) AS digest",
            "sketch.buckets",
        )
    )
    # Compare only the smallest id per digest, so exact duplicates add no further work.
    digest_groups = sketches.where("digest IS NOT NULL").groupBy("digest")
    digest_groups = digest_groups.agg(
        F.min("id").alias("original"), F.count("*").alias("copies")
    )
    with_original = sketches.join(
        stage_coalesced(digest_groups.where("copies > 1")), "digest", "left"
    )
    with_original = with_original.withColumn("original", F.coalesce("original", "id"))

    members = _find_shared_buckets(
        with_original.where("digest IS NOT NULL AND id = original")
    )
    texts = filter_by_ids(docs, members.select("id"), "id").withColumn(
        "text", sanitize_text("text")
    )
    texts = materialize(texts.distinct().withColumn("bytes", F.octet_length("text")))

    edges = _compare_candidates(
        _assign_to_leaders(members), texts, similarity.matcher, sizes
    )
    components = compute_connected_components(edges, sizes)
    candidates, metrics = materialize_with_metrics(
        coalesce_for_write(
            _assign_unresolved_buckets(
                _join_component_labels(members, "id", components)
            )
        )
    )
    if metrics["row_count"]:
        if similarity.linkable:
            candidate_docs = texts.join(
                candidates.select("id", "label").distinct(), "id"
            )
            candidates = stage_coalesced(
                candidates.join(similarity.linkable(candidate_docs), "id", "left_semi")
            )
        edges = _compare_candidates(candidates, texts, similarity.matcher, sizes)
        components = compute_connected_components(edges.union(components), sizes)
    return _join_component_labels(with_original, "original", components).select(
        "id", "size", "label"
    )


def _join_component_labels(
    df: DataFrame, join_key: str, components: DataFrame
) -> DataFrame:
    joined = df.join(components.withColumnRenamed("node", join_key), join_key, "left")
    return joined.withColumn("label", F.coalesce("component", join_key))


def _find_shared_buckets(sketches: DataFrame) -> DataFrame:
    """Return ``id``, ``rank``, ``bucket`` and ``leader`` (lowest rank) for multi-member buckets.

    Smaller texts rank first. When a bucket's texts collide on a common passage, the one with the
    least additional content is the most similar to the others.
    """
    rank_expr = (
        "shiftleft(least(size, 1048575L), 43) + shiftrightunsigned(xxhash64(id), 21)"
    )
    members = sketches.selectExpr("id", "size", "explode(buckets) AS bucket")
    leaders = members.groupBy("bucket").agg(
        F.expr(f"min({rank_expr}) AS leader"), F.expr("count(*) n")
    )
    shared_members = members.join(
        stage_coalesced(leaders.where("n > 1").drop("n")), "bucket"
    )
    return stage_coalesced(
        shared_members.selectExpr("id", f"{rank_expr} AS rank", "bucket", "leader")
    )


def _assign_to_leaders(members: DataFrame) -> DataFrame:
    """Group each document with the leaders it shares the most buckets with."""
    followers = members.where("rank != leader").groupBy("id", "leader").count()
    followers = top_n_per_key(
        followers, ["id"], [F.desc("count"), "leader"], _MAX_LEADERS_PER_DOC, "place"
    )
    leaders = members.where("rank = leader").select("id", "leader").distinct()
    select_exprs = ("leader AS circle", "id", "id AS label")
    return leaders.selectExpr(*select_exprs, "true AS probes").union(
        followers.selectExpr(*select_exprs, "false")
    )


def _assign_unresolved_buckets(members: DataFrame) -> DataFrame:
    """Group the members of multi-cluster buckets by each bucket's largest cluster.

    Buckets with the same largest cluster form one comparison group (``circle``), so a cluster that
    dominates a bucket in every band is processed only once.
    """
    members = stage_coalesced(members.select("bucket", "id", "label"))
    clusters_by_bucket = members.groupBy("bucket", "label").count().groupBy("bucket")
    bucket_stats = clusters_by_bucket.agg(
        F.expr("max(struct(count, label)).label AS circle"), F.expr("count(*) n")
    )
    candidates = members.join(
        stage_coalesced(bucket_stats.where("n > 1").drop("n")), "bucket"
    )
    return candidates.selectExpr(
        "circle", "id", "label", "label != circle AS probes"
    ).distinct()


def _compare_candidates(
    candidates: DataFrame, texts: DataFrame, matcher: Matcher, sizes: TaskSizes
) -> DataFrame:
    """Compare each probe with the rest of its group and return edges ``(a, b)`` between labels.

    Probes are hash-partitioned into blocks. Each probe block forms a tile with itself, with every
    later probe block, and with every non-probe block. The first non-probe block is merged into the
    diagonal tile, so that a small group needs only one tile.
    """
    candidates = stage_coalesced(candidates.join(texts.select("id", "bytes"), "id"))
    group_stats = candidates.groupBy("circle").agg(
        F.expr(
            f"ceil(sum(if(probes, bytes, 0)) / {sizes.block_bytes}) AS probe_blocks"
        ),
        F.expr(
            f"greatest(1, ceil(sum(if(probes, 0, bytes)) / {sizes.block_bytes})) AS blocks"
        ),
        F.expr("min(label) != max(label) AS is_mixed"),
    )
    block_rows = candidates.join(
        stage_coalesced(group_stats.where("is_mixed AND probe_blocks > 0")), "circle"
    )
    block_rows = block_rows.withColumn(
        "block", F.expr("pmod(hash(id), if(probes, probe_blocks, blocks))")
    )
    tiles_expr = """inline(if(
        probes,
        transform(sequence(0, probe_blocks + blocks - 2),
                  other -> struct(least(block, other) AS i, greatest(block, other) AS j)),
        transform(sequence(0, probe_blocks - 1),
                  own -> struct(own AS i, if(block = 0, own, probe_blocks + block - 1) AS j))))"""
    tile_rows = block_rows.join(texts, ["id", "bytes"]).selectExpr("*", tiles_expr)
    tile_rows = tile_rows.selectExpr(
        "circle", "i", "j", "label", "text", "probes AND block = i AS leads"
    )

    def compare_tile(tile: pa.Table) -> pa.Table:
        return _find_tile_links(tile, matcher)

    return tile_rows.groupBy("circle", "i", "j").applyInArrow(
        compare_tile, "a long, b long"
    )


def _find_tile_links(tile: pa.Table, matcher: Matcher) -> pa.Table:
    is_similar = matcher(tile["text"].combine_chunks())
    labels = tile["label"].to_numpy().copy()
    is_probe = tile["leads"].to_numpy()
    is_candidate = ~is_probe | (tile["i"][0] == tile["j"][0])
    edges = []
    for probe in np.flatnonzero(is_probe):
        is_candidate[probe] = False
        candidates = np.flatnonzero(is_candidate & (labels != labels[probe]))
        if len(candidates):
            matched_labels = np.unique(
                labels[candidates[is_similar(probe, candidates)]]
            )
            edges += [(labels[probe], label) for label in matched_labels]
            labels[np.isin(labels, matched_labels)] = labels[probe]
    src, dst = np.array(edges, np.int64).reshape(-1, 2).T
    return pa.table({"a": src, "b": dst})


def compute_connected_components(edges: DataFrame, sizes: TaskSizes) -> DataFrame:
    """Return each ``node`` in ``edges`` with its ``component``, the smallest connected node.

    Each task first contracts a bounded partition of the edges into star graphs. The iterative
    distributed algorithm that merges those stars runs only if there is more than one partition.
    """
    edges, metrics = materialize_with_metrics(edges)
    num_partitions = max(1, math.ceil(metrics["row_count"] / sizes.links_per_task))
    stars = edges.repartition(num_partitions).mapInArrow(
        _contract_edges, "node long, component long"
    )
    return materialize(
        stars if num_partitions == 1 else connected_components(stars.toDF("a", "b"))
    )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    endpoints = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if not endpoints:
        return
    nodes, node_indices = np.unique(
        np.concatenate(endpoints, axis=1), return_inverse=True
    )
    src, dst = node_indices.reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root[root] != root).any():
            root = root[root]
    yield pa.record_batch({"node": nodes, "component": nodes[root]})

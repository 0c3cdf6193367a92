"""Algorithms on undirected graphs represented as DataFrames of edges ``(a, b)``.

Every step is a join and a partially aggregated ``groupBy``, so a node's neighbours are never
collected into a list. Results are periodically staged in the shared folder to truncate lineage.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacancymill.operators.staging import materialize, materialize_with_metrics

_STEPS_PER_STAGE = 8
_MAX_STAGES = 50


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    both_directions_sql = (
        "inline(array(struct(a AS node, b AS other), struct(b AS node, a AS other)))"
    )
    return edges.selectExpr(
        both_directions_sql, *(name for name in edges.columns if name not in ("a", "b"))
    )


def _with_min_neighbor(directed_edges: DataFrame, adjacency: DataFrame) -> DataFrame:
    """Add ``hub`` to each edge: the minimum of its source node and that node's neighbours."""
    min_neighbors = adjacency.groupBy("node").agg(
        F.least(F.min("other"), "node").alias("hub")
    )
    return directed_edges.join(materialize(min_neighbors), "node")


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    edges_to_larger = edges.selectExpr("a AS node", "b AS other")
    return _with_min_neighbor(edges_to_larger, _symmetrize_edges(edges)).selectExpr(
        "hub AS a", "other AS b", "hub != node AS moved"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    edges_to_smaller = edges.selectExpr("b AS node", "a AS other", "moved")
    return _with_min_neighbor(edges_to_smaller, edges_to_smaller).selectExpr(
        "hub AS a",
        "if(other = hub, node, other) AS b",
        "moved OR other != hub AS moved",
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with its ``component``, the smallest node reachable from it.

    Alternates large-star and small-star (Kiveris et al., "Connected Components in MapReduce and
    Beyond", 2014) until every component is a star. Long chains shrink geometrically.
    """
    edges = materialize(
        edges.where("a != b").selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
    )
    changed = True
    while changed:
        updated_edges = _small_star(_large_star(edges))
        distinct_edges = updated_edges.groupBy("a", "b").agg(
            F.bool_or("moved").alias("moved")
        )
        edges, metrics = materialize_with_metrics(
            distinct_edges, moved=F.bool_or("moved")
        )
        edges = edges.drop("moved")
        changed = metrics["moved"]
    return edges.selectExpr("explode(array(a, b)) AS node", "a AS component").distinct()


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-8,
    links_per_shard: int = 1_000_000,
) -> DataFrame:
    """Compute weighted PageRank over distinct edges ``(a, b, weight)``.

    Returns ``node``, its number of ``neighbors``, its total edge weight ``strength`` and a
    ``score``. Converges when the L1 change in scores over one step is less than ``tolerance``.

    A random walk on an undirected graph has real eigenvalues, so second-order Richardson
    iteration (Golub and Varga, 1961) applies. At the default damping it scales the error by 0.56
    per step, whereas power iteration only guarantees 0.85. Nodes with more than
    ``links_per_shard`` neighbours are salted to spread their edges across several tasks.
    """
    directed_edges = _symmetrize_edges(materialize(edges))
    nodes, graph_stats = materialize_with_metrics(
        directed_edges.groupBy("node").agg(
            F.count("*").alias("neighbors"), F.sum("weight").alias("strength")
        ),
        most_neighbors=F.max("neighbors"),
    )
    if not graph_stats["row_count"]:
        return nodes.withColumn("score", F.lit(0.0))

    shard_count_sql = f"CAST(ceil(neighbors / {links_per_shard}) AS INT)"
    # Each node also gets a zero-weight self-loop that carries its state to the next iteration.
    transitions = directed_edges.join(nodes, "node").selectExpr(
        "node",
        f"pmod(hash(other), {shard_count_sql}) AS shard",
        "other",
        "weight / strength AS share",
    )
    transitions = materialize(
        transitions.union(nodes.selectExpr("node", "0", "node", "0D"))
    )
    is_sharded = graph_stats["most_neighbors"] > links_per_shard

    momentum = 2 / (1 + math.sqrt(1 - damping**2))
    teleport = (1 - damping) / graph_stats["row_count"]
    power_step_sql = f"{teleport!r}D + {damping!r}D * sum(score * share)"
    next_state = [
        F.expr(
            f"{momentum!r}D * ({power_step_sql}) + {1 - momentum!r}D * {_self_loop_value_sql('before')} AS score"
        ),
        F.expr(f"{_self_loop_value_sql('score')} AS before"),
        F.expr(f"{_self_loop_value_sql('shards')} AS shards"),
    ]

    def update_scores(state: DataFrame) -> DataFrame:
        if is_sharded:
            state = state.selectExpr("*", "explode(sequence(0, shards - 1)) AS shard")
        contributions = transitions.join(
            state.hint("shuffle_hash"), ["node", "shard"] if is_sharded else "node"
        )
        return contributions.groupBy(F.col("other").alias("node")).agg(*next_state)

    initial_score_sql = f"{1 / graph_stats['row_count']!r}D"
    state = nodes.selectExpr(
        "node",
        f"{initial_score_sql} AS score",
        f"{initial_score_sql} AS before",
        f"{shard_count_sql} AS shards",
    )
    for _ in range(_MAX_STAGES):
        for _ in range(_STEPS_PER_STAGE):
            state = update_scores(state)
        state, metrics = materialize_with_metrics(
            state, movement=F.expr("sum(abs(score - before))")
        )
        if metrics["movement"] < tolerance:
            return nodes.join(state.select("node", "score"), "node")
    raise RuntimeError(f"PageRank scores still move by {metrics['movement']} per step")


def _self_loop_value_sql(column: str) -> str:
    return f"max(if(node = other, {column}, NULL))"

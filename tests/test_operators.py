"""Tests for the generic operators against window or brute-force reference implementations."""

from __future__ import annotations

import re
import time
from collections import Counter
from itertools import pairwise
from random import Random
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.builders import day, create_df_from_tuples
from tests.comparison import assert_same_rows
from vacancymill.operators import ordered, staging
from vacancymill.operators.graph import connected_components, pagerank
from vacancymill.operators.neighbors import find_nearest_sets
from vacancymill.operators.phrases import find_phrases
from vacancymill.operators.quantiles import exact_quantiles
from vacancymill.operators.timeline import asof_join


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with two hot keys (one null) and many low-frequency keys."""
    rng = Random(5)
    rows = [
        (
            rng.choice(["hot", None, f"k{rng.randrange(200)}"]),
            rng.randrange(4),
            i,
            rng.randrange(99),
        )
        for i in range(1_500)
    ]
    return create_df_from_tuples(
        spark, "key string, coarse int, fine int, value int", rows
    )


@pytest.mark.usefixtures("tiny_slices")
def test_sliced_groups_match_native_window_functions(skewed):
    groups = ordered.OrderedGroups.of(skewed, ["key"], ["coarse", "fine"])
    sparse_col = F.when(F.col("value") > 95, F.col("fine"))
    result = groups.with_measures(
        place=ordered.row_number(),
        so_far=ordered.running_sum("value"),
        total=ordered.group_sum("value"),
        highest=ordered.running_max(sparse_col),
        lowest=ordered.remaining_min(sparse_col),
        before=ordered.previous_row("value"),
        after=ordered.next_row("value"),
    )
    window = Window.partitionBy("key").orderBy("coarse", "fine")
    expected_df = skewed.select(
        "*",
        F.row_number().over(window),
        F.sum("value").over(window),
        F.sum("value").over(Window.partitionBy("key")),
        F.max(sparse_col).over(window),
        F.min(sparse_col).over(window.rowsBetween(0, Window.unboundedFollowing)),
        F.lag(F.struct("value")).over(window),
        F.lead(F.struct("value")).over(window),
    )
    assert groups.is_sliced
    assert_same_rows(result.rows, expected_df)


@pytest.mark.usefixtures("tiny_slices")
def test_hot_key_is_split_into_small_slices(skewed):
    sizes_df = ordered.OrderedGroups.of(
        skewed, ["key"], ["coarse", "fine"]
    ).slice_sizes()
    assert sizes_df.where("key = 'hot'").count() > 10
    assert sizes_df.agg(F.max("count")).first()[0] < 150


@pytest.mark.usefixtures("tiny_slices")
def test_planning_stays_fast_with_large_cluster_slice_counts(spark, monkeypatch):
    monkeypatch.setattr(ordered, "_CUTS_PER_SHUFFLE_PARTITION", 8_192)
    df = spark.range(300_000).selectExpr("'hot' AS key", "id")
    numbered = ordered.OrderedGroups.of(df, ["key"], ["id"]).with_measures(
        place=ordered.row_number()
    )
    start_time = time.monotonic()
    assert numbered.rows.where("place = id + 1").count() == 300_000
    assert time.monotonic() - start_time < 120


@pytest.mark.usefixtures("tiny_slices")
def test_exact_quantiles_match_numpy(skewed):
    probabilities = {"least": 0, "low": 0.1, "median": 0.5, "high": 0.75, "most": 1}
    df = skewed.select(
        "key", F.when(F.col("value") > 3, F.col("value") / 7).alias("value")
    )
    values_by_key: dict = {}
    for key, value in df.dropna(subset="value").collect():
        values_by_key.setdefault(key, []).append(value)
    expected = [
        (key, *np.quantile(values, list(probabilities.values())).tolist())
        for key, values in values_by_key.items()
    ]
    assert_same_rows(exact_quantiles(df, ["key"], "value", probabilities), expected)


def test_asof_join_selects_latest_strictly_earlier_snapshot(spark):
    snapshots_df = create_df_from_tuples(
        spark,
        "key string, snapshot_date date",
        [("a", day(0)), ("a", day(5)), ("b", day(9))],
    )
    expected = [
        ("a", day(0), None),
        ("a", day(1), day(0)),
        ("a", day(5), day(0)),
        ("a", day(6), day(5)),
        ("a", day(9_000), day(5)),
        ("b", day(9), None),
        (None, day(6), None),
    ]
    df = create_df_from_tuples(
        spark, "key string, seen date", [row[:2] for row in expected]
    )
    assert_same_rows(asof_join(df, F.col("seen"), snapshots_df, ["key"]), expected)


@pytest.mark.parametrize("partitions", [1, 16])
def test_connected_components_handles_long_chains_and_hubs(spark, partitions):
    nodes = Random(6).sample([f"n{i}" for i in range(400)], 400)
    chain = nodes[:250]
    star = nodes[250:390]
    triangle = nodes[390:393]
    edges = [
        *pairwise(chain),
        *((star[0], leaf) for leaf in star),
        *pairwise([*triangle, triangle[0]]),
    ]
    expected = [
        (node, min(component))
        for component in (chain, star, triangle)
        for node in component
    ]
    edges_df = create_df_from_tuples(spark, "a string, b string", edges).repartition(
        partitions
    )
    assert_same_rows(connected_components(edges_df), expected)


@pytest.mark.parametrize("links_per_shard", [1_000, 7])
def test_pagerank_matches_exact_solution(spark, links_per_shard):
    rng = Random(7)
    # A hub, random edges and a disconnected path, where power iteration converges slowest.
    pairs = {(0, node) for node in range(1, 40)} | set(pairwise(range(40, 50)))
    pairs |= {tuple(sorted(rng.sample(range(40), 2))) for _ in range(60)}
    edges = [(a, b, rng.randint(1, 9)) for a, b in pairs]
    weights = np.zeros((50, 50))
    for a, b, weight in edges:
        weights[a, b] = weights[b, a] = weight
    expected = np.linalg.solve(
        np.eye(50) - 0.85 * weights / weights.sum(0), np.full(50, 0.15 / 50)
    )

    edges_df = create_df_from_tuples(spark, "a int, b int, weight bigint", edges)
    rows = sorted(pagerank(edges_df, links_per_shard=links_per_shard).collect())
    assert [row.neighbors for row in rows] == list((weights > 0).sum(0))
    assert [row.strength for row in rows] == list(weights.sum(0))
    assert [row.score for row in rows] == pytest.approx(expected, rel=1e-7)


def test_empty_partition_keys_form_single_sliceable_group(spark, tiny_slices):
    global_group = ordered.OrderedGroups.of(spark.range(100), [], ["id"])
    assert global_group.is_sliced
    numbered_df = global_group.with_measures(place=ordered.row_number()).rows
    assert_same_rows(numbered_df, enumerate(range(1, 101)))


def test_nearest_sets_meet_quality_target_with_small_blocks(spark):
    rng = Random(8)
    item_pools = [rng.sample(range(300), 30) for _ in range(12)]
    sets = {
        f"o{i}": {*rng.sample(rng.choice(item_pools), 12), *rng.sample(range(300), 3)}
        for i in range(600)
    }
    sets |= {f"copy{i}": set(range(400, 412)) for i in range(300)}
    sets |= {"giant": set(range(300)), "alone": set(range(500, 512))}
    members = [(owner, str(item)) for owner, items in sets.items() for item in items]

    def jaccard(a: str, b: str) -> float:
        return len(sets[a] & sets[b]) / len(sets[a] | sets[b])

    df = create_df_from_tuples(
        spark, "owner string, item string", [*members, *members[:50], ("tiny", "1")]
    )
    neighbors = find_nearest_sets(
        df, 5, min_size=10, quality=0.95, block_size=64
    ).collect()
    optimal_total = sum(
        sum(sorted(jaccard(a, b) for b in sets if b != a)[-5:]) for a in sets
    )

    assert all(
        row.similarity == jaccard(row.owner, row.neighbor) > 0 for row in neighbors
    )
    assert all(row.owner != row.neighbor for row in neighbors)
    assert Counter(row.owner for row in neighbors) == dict.fromkeys(
        sets.keys() - {"alone"}, 5
    )
    assert sum(row.similarity for row in neighbors) >= 0.95 * optimal_total


def test_nearest_sets_meet_quality_target_at_scale_with_default_settings(spark):
    rng = Random(3)
    item_pools = [rng.sample(range(1_000), 40) for _ in range(100)]
    membership = np.zeros((6_000, 1_000), np.float32)
    for row in membership:
        row[rng.sample(rng.choice(item_pools), 12) + rng.sample(range(1_000), 4)] = 1
    intersections = membership @ membership.T
    sizes = membership.sum(axis=1)
    jaccard = intersections / (np.add.outer(sizes, sizes) - intersections)
    np.fill_diagonal(jaccard, 0)

    members = [
        (str(owner), str(item)) for owner, item in np.argwhere(membership).tolist()
    ]
    neighbors = find_nearest_sets(
        spark.createDataFrame(members, "owner string, item string"), 5
    ).collect()
    similarities = [jaccard[int(row.owner), int(row.neighbor)] for row in neighbors]
    assert np.allclose(similarities, [row.similarity for row in neighbors])
    assert np.sum(similarities) >= 0.9 * np.partition(jaccard, -5)[:, -5:].sum()


@pytest.mark.parametrize("broadcast_bytes", [2**20, 0])
def test_finds_phrases_with_and_without_broadcast(spark, broadcast_bytes):
    rng = Random(9)

    def generate_text(max_length: int) -> str:
        return "".join(rng.choices("aab1  .+é\n🚀", k=rng.randint(0, max_length)))

    phrases = sorted({generate_text(4).strip() for _ in range(300)} - {""})
    texts = [generate_text(20) for _ in range(300)]
    patterns = {
        phrase: re.compile(f"(?<![a-z0-9]){re.escape(phrase)}(?![a-z0-9])")
        for phrase in phrases
    }
    expected = [
        (i, [phrase for phrase in phrases if patterns[phrase].search(text)])
        for i, text in enumerate(texts)
    ]
    documents_df = create_df_from_tuples(
        spark, "id int, body string", enumerate(text.upper() for text in texts)
    )
    vocabulary_df = create_df_from_tuples(spark, "name string", zip(phrases))
    assert_same_rows(
        find_phrases(documents_df, "id", F.col("body"), vocabulary_df, broadcast_bytes),
        expected,
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    staged_df, metrics = staging.materialize_with_metrics(
        spark.range(5), largest=F.max("id")
    )
    assert metrics == {"row_count": 5, "largest": 4}
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in staged_df.inputFiles()
    )


def test_missing_checkpoint_dir_raises_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        staging.get_checkpoint_dir(cluster_session)

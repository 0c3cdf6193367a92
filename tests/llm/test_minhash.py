"""Tests for near-duplicate clustering against a brute-force pairwise comparison."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tests.builders import create_df_from_tuples
from tests.comparison import assert_same_rows
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    make_sliced_string_array,
    read_fixture_rows,
    add_conflicting_columns,
)
from vacancymill.llm.linking import TaskSizes, compute_connected_components
from vacancymill.llm.minhash import (
    CirculantMinHash,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from vacancymill.llm.queries import near_duplicates


def compute_expected_rows(texts: dict[int, str | None]) -> list[tuple]:
    shingle_sets = {
        doc_id: set(map(hash, brute_force.shingles(text)))
        for doc_id, text in texts.items()
    }
    labels = brute_force.find_connected_components(shingle_sets, brute_force.are_near)
    return [
        (doc_id, len(shingle_sets[doc_id]), label, doc_id == label)
        for doc_id, label in labels.items()
    ]


def make_numbered_words(prefix: str, start: int, stop: int) -> str:
    return " ".join(f"{prefix}{i}" for i in range(start, stop))


def make_near_threshold_texts() -> list[str | None]:
    """Generate groups of texts with many pairs just above or below the similarity threshold."""
    rng = random.Random(0)
    base_words = prose(1, 200).split()
    edited = [
        " ".join(
            f"x{rng.random()}" if rng.random() < 0.025 else word for word in base_words
        )
        for _ in range(120)
    ]
    shared_prefix_texts = [
        f"{prose(2, 60)} {prose(100 + n, 1 + n % 40)}" for n in range(150)
    ]
    chain = [make_numbered_words("c", 10 * step, 10 * step + 100) for step in range(40)]
    at_threshold = [
        make_numbered_words("t", 0, 79),
        make_numbered_words("t", 0, 104),
        make_numbered_words("u", 0, 78),
    ]
    at_threshold.append(make_numbered_words("u", 0, 104))
    short_texts = ["a b", "A  B", "a b c", "É", "é", "a b c d e", "a b c d e a b c d e"]
    texts = [
        *edited,
        *shared_prefix_texts,
        *chain,
        *at_threshold,
        *short_texts,
        *EDGE_CASE_TEXTS * 2,
    ]
    texts += [prose(3)] * 200
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "sizes", [TaskSizes(), TaskSizes(block_bytes=9_000, links_per_task=150)]
)
def test_clusters_match_brute_force_regardless_of_task_size(spark, sizes):
    texts = make_near_threshold_texts()
    clusters_df = cluster_near_duplicates(
        add_conflicting_columns(documents(spark, texts)), sizes=sizes
    )
    assert_same_rows(clusters_df, compute_expected_rows(dict(enumerate(texts))))


def test_clusters_match_brute_force_on_fixture_documents(spark, supplied):
    texts = {row["doc_id"]: row["text"] for row in read_fixture_rows(supplied)}
    assert_same_rows(near_duplicates(spark, supplied), compute_expected_rows(texts))


def test_signature_matches_two_permutation_definition():
    minhash = CirculantMinHash()
    scatter, rank = minhash.permutations
    assert (np.sort(scatter) == np.sort(rank)).all() and len(set(rank.tolist())) == len(
        rank
    )
    shingles, offsets = minhash.shingle_sets(
        make_sliced_string_array([prose(1, 5_000)])
    )
    positions = scatter[shingles >> np.uint64(44)]
    expected = [np.roll(rank, -shift)[positions].min() for shift in range(128)]
    assert minhash.signatures(shingles, offsets)[0].tolist() == expected


def test_signature_agreement_approximates_jaccard_similarity():
    minhash = CirculantMinHash()
    texts = [
        make_numbered_words(f"p{pair}_", 0, stop)
        for pair in range(200)
        for stop in (79, 104)
    ]
    signatures = minhash.signatures(
        *minhash.shingle_sets(make_sliced_string_array(texts))
    )
    assert (signatures[::2] == signatures[1::2]).mean() == pytest.approx(0.75, abs=0.01)


def test_long_texts_are_compared_without_truncation(spark):
    prefix = prose(1, 100_000)
    suffix = prose(2, 100_000)
    texts = [
        f"{prefix} {suffix}",
        f"{prefix} {prose(3, 100_000)}",
        f"new {prefix} {suffix}",
    ]
    clusters_df = cluster_near_duplicates(documents(spark, texts))
    assert_same_rows(
        clusters_df.select("doc_id", "component_id"), [(0, 0), (1, 1), (2, 0)]
    )


def test_deduplication_keeps_one_row_per_cluster_and_preserves_schema(spark):
    expected_rows = [
        (-5, prose(1)),
        (2, prose(2)),
        (3, None),
        (4, ""),
        (None, prose(1)),
    ]
    rows = [
        *expected_rows,
        (2, prose(2)),
        (7, prose(1).upper()),
        (7, prose(1).upper()),
        (3, None),
    ]
    ddl = "doc_id int, text string"
    docs_df = add_conflicting_columns(create_df_from_tuples(spark, ddl, rows))
    expected_df = add_conflicting_columns(
        create_df_from_tuples(spark, ddl, expected_rows)
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_same_rows(deduplicated_df, expected_df)


@pytest.mark.parametrize("links_per_task", [40, 10_000])
def test_connected_components_handle_long_chains_and_star_graphs(spark, links_per_task):
    chain = random.Random(0).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((500, leaf) for leaf in range(200, 300)),
    ]
    components_df = compute_connected_components(
        create_df_from_tuples(spark, "a bigint, b bigint", edges),
        TaskSizes(links_per_task=links_per_task),
    )
    assert_same_rows(
        components_df,
        [(n, 0 if n < 100 else 200) for n in {*chain, 500, *range(200, 300)}],
    )

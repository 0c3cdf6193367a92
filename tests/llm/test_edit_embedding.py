"""Test edit fingerprints against a reference walk, and clusters against exact edit distance."""

from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import evaluate_expression, create_df_from_tuples
from tests.comparison import assert_same_rows
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_key,
    documents,
    prose,
    make_sliced_string_array,
    add_conflicting_columns,
)
from vacancymill.llm.edit_embedding import (
    EditEmbedding,
    cluster_by_edit_distance,
    fingerprint,
    is_within_edit_distance,
    estimate_similarity,
)


def add_typos(text: str, count: int, seed: int) -> str:
    rng = random.Random(seed)
    for _ in range(count):
        position = rng.randrange(len(text))
        delete_count, replacement = rng.choice([(0, "#"), (1, ""), (1, "#")])
        text = text[:position] + replacement + text[position + delete_count :]
    return text


def compute_mean_similarity(spark, pairs) -> float:
    similarity = estimate_similarity(fingerprint("a"), fingerprint("b"))
    return float(
        np.mean(evaluate_expression(spark, similarity, "a string, b string", pairs))
    )


def test_embedding_bits_match_reference_walk():
    embedding, text = EditEmbedding(), prose(1, 80)
    expected = np.zeros((embedding.walks, embedding.bits_per_walk), int)
    for walk, step_masks in enumerate(embedding.coins(0, 10 * len(text)).T.tolist()):
        symbols, position = [], 0
        while position < len(text):
            symbols.append(ord(text[position]) % 255 + 1)
            position += (symbols[-1] & step_masks[len(symbols) - 1]).bit_count() % 2
        for step, sampled_walk, bit, mask in embedding._samples.tolist():
            if sampled_walk == walk and step < len(symbols):
                expected[walk, bit] = ((256 + symbols[step]) & mask).bit_count() % 2
    assert (embedding.bits(make_sliced_string_array([text]))[0] == expected).all()


def test_fingerprint_is_independent_of_other_texts_in_batch():
    embedding = EditEmbedding()
    texts = [*EDGE_CASE_TEXTS, *(prose(seed, 5 * seed + 1) for seed in range(40))]
    unbatched = [
        embedding.fingerprints(make_sliced_string_array([text]))[0].as_py()
        for text in texts
    ]
    assert (
        embedding.fingerprints(make_sliced_string_array(texts)).to_pylist() == unbatched
    )
    assert unbatched[0] == "0" * 128 and len(set(unbatched)) == len(texts) - 1


def test_similarity_decreases_with_edit_count(spark):
    texts = [prose(seed, 300) for seed in range(60)]
    means = [
        compute_mean_similarity(
            spark, [(text, add_typos(text, edits, n)) for n, text in enumerate(texts)]
        )
        for edits in (0, 2, 20, 200)
    ]
    assert means == sorted(means, reverse=True) and means[0] == 1 and means[1] > 0.9
    # Walks over unrelated texts match by chance, at roughly the texts' character collision rate.
    baseline_similarity = compute_mean_similarity(
        spark, zip(texts, texts[1:], strict=False)
    )
    assert baseline_similarity == pytest.approx(0.08, abs=0.06)


@pytest.mark.parametrize("words", [40, 100_000])
def test_similarity_weights_both_halves_equally(spark, words):
    seeds = range(1, 2 if words > 100 else 40)
    pairs = [
        [prose(seed, words) + prose(k + seed, words) for k in (100, 200)]
        for seed in seeds
    ]
    assert compute_mean_similarity(spark, pairs) == pytest.approx(0.52, abs=0.12)


@given(st.text("abc", max_size=9), st.text("abc", max_size=9), st.integers(0, 10))
@settings(max_examples=2_000, deadline=None, database=None)
def test_edit_distance_check_matches_brute_force(left, right, limit):
    code_points = (np.array(list(map(ord, text))) for text in (left, right))
    assert is_within_edit_distance(*code_points, limit) == (
        brute_force.edit_distance(left, right) <= limit
    )


@pytest.mark.parametrize(
    ("limits", "added"), [({"max_edits": 8, "max_share": 0.01}, 17), ({}, 400)]
)
def test_clustering_has_high_recall_and_no_false_positives(spark, limits, added):
    originals = [prose(seed, 150 + seed) for seed in range(200)]
    near_duplicates = [
        add_typos(text, 1 + n % 8, n) for n, text in enumerate(originals)
    ]
    non_duplicates = [f"{text}{'?' * added}" for text in originals]
    rows_by_id = collect_by_key(
        cluster_by_edit_distance(
            documents(spark, originals + near_duplicates + non_duplicates), **limits
        )
    )
    assert all(rows_by_id[n].class_id == n for n in [*range(200), *range(400, 600)])
    assert all(rows_by_id[200 + n].class_id in (n, 200 + n) for n in range(200))
    assert sum(rows_by_id[200 + n].class_id == n for n in range(200)) >= 180


def test_edit_threshold_scales_with_text_length(spark):
    originals = [
        prose(seed, words) for seed, words in enumerate([12, 100, 300, 2_000, 10_000])
    ]
    # The typos are synthetic.
    near_duplicates = [
        add_typos(text, len(text) // 30, n) for n, text in enumerate(originals)
    ]
    rows_by_id = collect_by_key(
        cluster_by_edit_distance(documents(spark, originals + near_duplicates))
    )
    assert [rows_by_id[n].class_id for n in range(10)] == [0, 1, 2, 3, 4] * 2


def test_edit_threshold_is_ten_percent_of_longer_text(spark):
    first, second = (prose(seed, 400)[:900] for seed in (1, 2))
    texts = [first, first + "?" * 100, second, second + "?" * 101]
    rows_by_id = collect_by_key(cluster_by_edit_distance(documents(spark, texts)))
    assert [rows_by_id[n].class_id for n in range(4)] == [0, 0, 2, 3]


def test_clustering_handles_nulls_empty_text_and_duplicate_ids(spark):
    rows = [(1, None), (2, ""), (3, "x"), (4, "x"), (4, "x"), (5, "y"), (None, "x")]
    docs = add_conflicting_columns(
        create_df_from_tuples(spark, "doc_id bigint, text string", rows)
    )
    expected = [
        (1, 0, 1),
        (2, 0, 2),
        (3, 1, 3),
        (4, 1, 3),
        (4, 1, 3),
        (5, 1, 5),
        (None, 1, None),
    ]
    assert_same_rows(cluster_by_edit_distance(docs), expected)

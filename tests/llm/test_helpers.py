"""Tests for shared corpus helpers: text batching, ID filters, and the label and logistic models."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import create_df_from_tuples
from tests.comparison import assert_same_rows
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_sliced_string_array,
    add_conflicting_columns,
)
from vacancymill.llm import selection
from vacancymill.llm.batches import TokenizedTexts, limit_arrow_batch_size, iter_slices
from vacancymill.llm.label_model import fit_em
from vacancymill.llm.logistic import CooMatrix, fit_logistic, sigmoid


@given(st.lists(st.text(" \t\n\x0b\x1c\xa0aé😀", max_size=12), min_size=1, max_size=6))
@settings(deadline=None, database=None)
def test_tokenizes_on_ascii_whitespace(texts):
    tokenized = TokenizedTexts.of(make_sliced_string_array(texts))
    vocabulary = np.array(tokenized.vocabulary.to_pylist(), object)
    tokens_per_text = np.split(vocabulary[tokenized.ids], tokenized.offsets[1:-1])
    assert list(map(list, tokens_per_text)) == list(map(brute_force.words, texts))


def test_slices_cover_each_text_once_without_splitting_it():
    texts = make_sliced_string_array([*EDGE_CASE_TEXTS, "x" * 500, "y"])
    batches = [texts[batch_slice].to_pylist() for batch_slice in iter_slices(texts, 60)]
    assert sum(batches, []) == texts.to_pylist()
    assert all(
        len(batch) == 1 or len("".join(batch).encode()) <= 60 for batch in batches
    )


def test_limits_arrow_batch_size_only_when_unset(spark):
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    default_session = spark.newSession()
    tuned_session = spark.newSession()
    tuned_session.conf.set(config_key, "100m")
    for session in (default_session, tuned_session):
        limit_arrow_batch_size(session)
    assert (
        default_session.conf.get(config_key),
        tuned_session.conf.get(config_key),
    ) == ("6m", "100m")


@pytest.mark.parametrize("bitmap_words", [1, 2**20])
def test_id_filters_are_exact_even_with_saturated_bitmap(
    spark, monkeypatch, bitmap_words
):
    monkeypatch.setattr(selection, "_BITMAP_WORDS", bitmap_words)
    keys = [None, 3, *range(-300, 300)]
    df = add_conflicting_columns(create_df_from_tuples(spark, "key bigint", zip(keys)))
    ids_df = spark.range(0, 900, 3)
    matched_df = selection.filter_by_ids(df, ids_df, "key")
    unmatched_df = selection.exclude_ids(df, ids_df, "key")
    assert matched_df.columns == unmatched_df.columns == df.columns
    assert_same_rows(
        matched_df.select("key"), zip(key for key in keys if key in range(0, 900, 3))
    )
    assert_same_rows(
        unmatched_df.select("key"),
        zip(key for key in keys if key not in range(0, 900, 3)),
    )


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    sensitivity = np.array([0.95, 0.9, 0.7, 0.6])
    specificity = np.array([0.9, 0.6, 0.95, 0.7])
    true_labels = rng.random((200_000, 1)) < 0.7
    is_correct = rng.random((len(true_labels), 4)) < np.where(
        true_labels, sensitivity, specificity
    )
    votes = np.where(is_correct == true_labels, 1, -1) * (
        rng.random(is_correct.shape) < 0.8
    )
    model = fit_em(*np.unique(votes, axis=0, return_counts=True), "abcd")
    assert model.prior == pytest.approx(0.7, abs=0.02)
    assert model.sensitivity == pytest.approx(sensitivity, abs=0.02)
    assert model.specificity == pytest.approx(specificity, abs=0.02)


def test_logistic_regression_recovers_weights_from_soft_labels():
    dense = np.random.default_rng(0).normal(size=(500, 3))
    rows, columns = np.nonzero(dense)
    features = CooMatrix(rows, columns, dense[rows, columns], dense.shape)
    weights, bias = fit_logistic(
        features, sigmoid(dense @ [2, -1, 0] + 0.5), np.ones(500), 1e-6
    )
    assert [*weights, bias] == pytest.approx([2, -1, 0, 0.5], abs=0.01)

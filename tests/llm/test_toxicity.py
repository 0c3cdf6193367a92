"""Tests for the toxicity classifier on held-out labels. The toxic examples here are synthetic."""

from __future__ import annotations

import math
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.builders import evaluate_expression, create_df_from_tuples
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_key,
    prose,
    make_sliced_string_array,
    read_fixture_rows,
    add_conflicting_columns,
)
from vacancymill.llm.queries import TOXICITY_THRESHOLD, toxicity_scores
from vacancymill.llm.toxicity import CharNgramHasher, fit_toxicity_model, toxicity_score

DDL = "text string, toxic int"
LABELLED_ROWS = [
    *((prose(seed, 30), 0) for seed in range(150)),
    *(
        (f"{prose(seed, 15)} you blockhead, {prose(-seed, 15)}", 1)
        for seed in range(200, 250)
    ),
]


def scores(spark, model, texts) -> list[float]:
    return evaluate_expression(
        spark, toxicity_score("text", model), "text string", zip(texts)
    )


def test_ngrams_respect_word_boundaries_and_are_deduplicated_per_text():
    hasher = CharNgramHasher(shortest=3, longest=4)
    # Expected n-grams: " ab", "abc", "bc ", " abc", "abc " and " é ".
    assert len(hasher.present(make_sliced_string_array(["abc ABC,abc! é"]))) == 6
    assert set(hasher.present(make_sliced_string_array(["É...abc"]))) == set(
        hasher.present(make_sliced_string_array(["abc é"]))
    )
    assert len(hasher.present(make_sliced_string_array(["abc", "", "abc"]))) == 10


def test_ratios_match_naive_bayes_and_generalize_to_spelling_variants(spark):
    unlabelled_rows = [("you blockhead", None), (None, None)]
    model = fit_toxicity_model(
        add_conflicting_columns(
            create_df_from_tuples(spark, DDL, LABELLED_ROWS + unlabelled_rows)
        )
    )
    assert model.ratios.max() == pytest.approx(math.log((51 / 52) / (1 / 152)))
    toxic_texts = [
        "What a BLOCKHEAD!!",
        "you blockheads",
        f"{prose(7, 20_000)}{' you blockhead' * 20}",
    ]
    assert min(scores(spark, model, toxic_texts)) > 0.5
    non_toxic_scores = scores(spark, model, [*EDGE_CASE_TEXTS, prose(9, 400_000)])
    assert (
        0 < min(non_toxic_scores)
        and max(non_toxic_scores) < 0.1
        and non_toxic_scores[0] == non_toxic_scores[1]
    )


def test_sampling_preserves_class_prior(spark):
    uninformative_rows = [(f"{'-' * i} same", i % 10 == 0) for i in range(2_000)]
    train_df = create_df_from_tuples(
        spark, "text string, toxic boolean", uninformative_rows
    )
    model = fit_toxicity_model(train_df, max_fit_rows=300)
    assert scores(spark, model, ["same"]) == [pytest.approx(0.1, abs=0.03)]


@pytest.mark.parametrize(
    ("rows", "score"), [([], 0.5), ([(None, 0)] * 50, 0), ([("", 1)] * 50, 1)]
)
def test_fit_handles_empty_or_single_class_data(spark, rows, score):
    model = fit_toxicity_model(create_df_from_tuples(spark, DDL, rows))
    assert scores(spark, model, ["anything"]) == [pytest.approx(score, abs=0.01)]


def test_meets_per_class_recall_on_held_out_documents(spark, supplied_large):
    rows_by_id = collect_by_key(toxicity_scores(spark, supplied_large))
    labels = read_fixture_rows(supplied_large, "labels")
    labels = [row for row in labels if rows_by_id[row["doc_id"]].held_out]
    for label, min_recall in ((1, 0.9), (0, 0.99)):
        correct = [
            rows_by_id[row["doc_id"]].predicted == label
            for row in labels
            if row["toxic"] == label
        ]
        assert sum(correct) >= min_recall * len(correct) > 0


def test_held_out_labels_do_not_leak_into_scores(spark, supplied, tmp_path):
    labels = read_fixture_rows(supplied, "labels")
    for row in labels:
        row["toxic"] ^= zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    pq.write_table(
        pa.Table.from_pylist(read_fixture_rows(supplied)),
        tmp_path / "documents.parquet",
    )
    assert collect_by_key(toxicity_scores(spark, str(tmp_path))) == collect_by_key(
        toxicity_scores(spark, supplied)
    )


def test_duplicates_do_not_dominate_training_sample(spark):
    hash_ordered_df = create_df_from_tuples(spark, DDL, LABELLED_ROWS).orderBy(
        F.shiftrightunsigned(F.xxhash64("text"), 1)
    )
    duplicates = [tuple(hash_ordered_df.where("toxic = 0").first())] * 100
    model = fit_toxicity_model(
        create_df_from_tuples(spark, DDL, LABELLED_ROWS + duplicates), max_fit_rows=40
    )
    non_toxic_score, toxic_score = model.probabilities(
        make_sliced_string_array([prose(700), f"{prose(700)} you blockhead"])
    )
    assert non_toxic_score.as_py() < 0.1 and toxic_score.as_py() > 0.9


def test_model_retains_all_discriminative_ngrams(spark):
    toxic_text = " ".join(f"{zlib.crc32(bytes(i)):x}" for i in range(400))
    rows = [*LABELLED_ROWS[:30], *((f"{toxic_text}{'!' * i}", 1) for i in range(30))]
    model = fit_toxicity_model(create_df_from_tuples(spark, DDL, rows))
    non_toxic_ngrams = model.grams.present(
        make_sliced_string_array([text for text, _ in LABELLED_ROWS[:30]])
    )
    discriminative_ngrams = set(
        model.grams.present(make_sliced_string_array([toxic_text]))
    ) - set(non_toxic_ngrams)
    assert len(discriminative_ngrams) > 5_000 and discriminative_ngrams <= set(
        model.buckets
    )


def test_recall_is_robust_to_heavily_duplicated_long_text(spark, supplied_large):
    texts = {row["doc_id"]: row["text"] for row in read_fixture_rows(supplied_large)}
    train_rows, held_out_rows = [], []
    for row in read_fixture_rows(supplied_large, "labels"):
        is_held_out = zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2
        (held_out_rows if is_held_out else train_rows).append(
            (texts[row["doc_id"]], row["toxic"])
        )
    long_text = next(
        text for text, toxic in train_rows if not toxic and len(set(text.split())) > 500
    )
    model = fit_toxicity_model(
        create_df_from_tuples(
            spark, DDL, train_rows + [(long_text, 0)] * (len(train_rows) // 2)
        )
    )
    for label, min_recall in ((1, 0.9), (0, 0.99)):
        probabilities = model.probabilities(
            make_sliced_string_array(
                [text for text, toxic in held_out_rows if toxic == label]
            )
        )
        assert (
            (probabilities.to_numpy() >= TOXICITY_THRESHOLD) == label
        ).mean() >= min_recall

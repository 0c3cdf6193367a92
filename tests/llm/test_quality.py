"""Tests for quality signals against brute-force counts, and predictions against unseen labels."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.comparison import assert_same_rows
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_key,
    documents,
    prose,
    read_fixture_rows,
    add_conflicting_columns,
)
from vacancymill.llm import quality
from vacancymill.llm.queries import document_quality

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
CLEAN_TEXTS = [prose(seed) for seed in range(150)]
LOW_QUALITY_TEXTS = [prose(seed).replace(" ", " | ") for seed in range(20)]


def test_counts_match_brute_force_on_edge_case_and_long_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "a b c x a b c",
        "c d",
        "e a b c",
        prose(1, 400_000),
    ]
    quality_df = quality.assess_quality(
        add_conflicting_columns(documents(spark, texts))
    )
    expected = [
        (doc_id, *brute_force.compute_base_counts(text))
        for doc_id, text in enumerate(texts)
    ]
    assert_same_rows(quality_df.select("doc_id", *COUNT_COLUMNS), expected)
    assert [row.doc_id for row in quality_df.where("kept").collect()] == [
        len(texts) - 1
    ]


def test_hard_rejection_thresholds_are_exclusive(spark):
    def make_text(num_unique: int, num_repeated: int) -> str:
        return " ".join(
            [*(f"w{i}" for i in range(num_unique)), *["again"] * num_repeated]
        )

    docs_df = documents(
        spark,
        [make_text(49, 0), make_text(50, 0), make_text(30, 30), make_text(30, 31)],
    )
    rows_by_id = collect_by_key(quality.assess_quality(docs_df))
    assert [rows_by_id[doc_id].base_failed for doc_id in range(4)] == [
        True,
        False,
        False,
        True,
    ]


def test_predictions_match_fixture_labels(spark, supplied):
    rows_by_id = collect_by_key(document_quality(spark, supplied))
    for row in read_fixture_rows(supplied):
        counts = tuple(rows_by_id[row["doc_id"]][name] for name in COUNT_COLUMNS)
        assert counts == brute_force.compute_base_counts(row["text"])
    labels = read_fixture_rows(supplied, "labels")
    eligible_rows = [row for row in labels if not rows_by_id[row["doc_id"]].base_failed]
    for label in (0, 1):
        correct = [
            rows_by_id[row["doc_id"]].kept == label
            for row in eligible_rows
            if row["quality"] == label
        ]
        assert sum(correct) >= 0.99 * len(correct) > 0


def test_filter_keeps_all_documents_in_clean_corpus(spark):
    assert quality.filter_by_quality(documents(spark, CLEAN_TEXTS)).count() == len(
        CLEAN_TEXTS
    )


def test_random_rule_is_downweighted_and_rejects_no_documents(spark):
    def build_rules(signals):
        random_vote = F.xxhash64(signals["word_chars"]) % 2 == 0
        return quality.default_rules(signals) | {
            "coin": quality.vote(random_vote, ~random_vote)
        }

    docs_df = documents(spark, CLEAN_TEXTS + LOW_QUALITY_TEXTS)
    _, good_vote_weights, _ = quality.fit_rule_accuracies(
        docs_df, build_rules
    ).evidence()
    assert good_vote_weights[-1] < 1 < good_vote_weights[0]
    assert_same_rows(
        quality.filter_by_quality(docs_df, build_rules), enumerate(CLEAN_TEXTS)
    )


def test_filter_preserves_columns_duplicate_rows_and_null_ids(spark):
    docs_df = documents(
        spark, [*CLEAN_TEXTS[:40], *LOW_QUALITY_TEXTS[:8], None]
    ).replace(0, None, "doc_id")
    docs_df = add_conflicting_columns(docs_df.union(docs_df))
    filtered_df = quality.filter_by_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert_same_rows(filtered_df, docs_df.where("nvl(doc_id, 0) < 40"))

"""Tests for source mixing against brute-force allocation and sampling in sorted order."""

from __future__ import annotations

from collections import Counter
from itertools import cycle

import pytest

from tests.builders import evaluate_expression, create_df_from_tuples
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    read_fixture_rows,
    add_conflicting_columns,
)
from vacancymill.llm.mixing import (
    cyclic_weights,
    explicit_weights,
    plan_mix,
    word_count,
)
from vacancymill.llm.queries import source_mix

DDL = "doc_id bigint, source string, text string"


def assert_meets_targets(rows: list, budget: float) -> None:
    source_sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    for row in rows:
        source_sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
        max_doc_sizes[row.source] = max(max_doc_sizes[row.source], row.size)
    sorted_sources = sorted(
        source_sizes, key=lambda source: (source is None, source or "")
    )
    targets = brute_force.compute_mix_targets(
        source_sizes, dict(zip(sorted_sources, cycle((5, 2, 1)))), budget, 2
    )
    for row in rows:
        assert row.source_size == source_sizes[row.source] and row.taken <= 2 * row.size
        assert row.target == pytest.approx(targets[row.source])
    assert all(
        abs(sampled_sizes[source] - targets[source]) <= max_doc_sizes[source] / 2
        for source in source_sizes
    )


def test_word_count_matches_brute_force(spark):
    texts = [*EDGE_CASE_TEXTS, "a", "b", "", "c " * 1_500_000, ""]
    counts = evaluate_expression(spark, word_count("text"), "text string", zip(texts))
    assert counts == [len(brute_force.words(text)) for text in texts]


def test_mix_meets_targets_on_fixture_documents(spark, supplied):
    rows = source_mix(spark, supplied).collect()
    expected_sizes = {
        row["doc_id"]: len(brute_force.words(row["text"]))
        for row in read_fixture_rows(supplied)
    }
    assert {row.doc_id: row.size for row in rows} == expected_sizes
    assert_meets_targets(rows, 1.5)


def test_samples_meet_budgets_and_are_nested_and_independent_of_partitioning(spark):
    sources = (
        ["hot"] * 6_000
        + ["B"] * 900
        + ["a"] * 40
        + [None] * 2_000
        + ["é", "", "silent"]
    )
    rows = [
        (n, s, None if s == "silent" else "w " * (n % 7)) for n, s in enumerate(sources)
    ]
    docs_df = add_conflicting_columns(create_df_from_tuples(spark, DDL, rows))
    budgets = (0.1, 0.7, 1.5, 3.0)
    mix = plan_mix(docs_df, cyclic_weights((5, 2, 1)), budgets)
    allocations = mix.allocation().collect()
    copies = [
        {row.id: row.copies for row in allocations if row.budget == budget}
        for budget in budgets
    ]
    for budget in budgets:
        assert_meets_targets(
            [row for row in allocations if row.budget == budget], budget
        )
    assert all(
        copies[0][n] <= copies[1][n] <= copies[2][n] <= copies[3][n] for n in copies[0]
    )

    ids_by_draw = [
        row.id for row in mix.sized.where("source = 'hot'").orderBy("draw").collect()
    ]
    assert [copies[1][n] for n in ids_by_draw] == sorted(
        (copies[1][n] for n in ids_by_draw), reverse=True
    )

    sampled_df = plan_mix(
        docs_df.repartition(5), cyclic_weights((5, 2, 1)), [1.5]
    ).take(docs_df, 1.5)
    assert sampled_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in sampled_df.collect()) == +Counter(copies[2])
    with pytest.raises(ValueError, match="planned for"):
        mix.take(docs_df, 0.2)


def test_excludes_unlisted_sources_and_samples_duplicate_ids_together(spark):
    rows = [
        *[(1, "a", "w")] * 10,
        *[(None, "b", "w")] * 10,
        *((n, "c", "w") for n in range(2, 22)),
    ]
    docs_df = create_df_from_tuples(spark, DDL, rows)
    weights_df = create_df_from_tuples(
        spark, "source string, weight int", [("a", 4), ("b", 1)]
    )
    sampled_df = plan_mix(docs_df, explicit_weights(weights_df), [0.25]).take(
        docs_df, 0.25
    )
    assert Counter(row.source for row in sampled_df.collect()) == {"a": 10}

"""Tests for each corpus pipeline stage and for every query on empty tables."""

from __future__ import annotations

import os
import subprocess
import sys
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.builders import create_df_from_tuples
from tests.llm import brute_force
from tests.llm.samples import EDGE_CASE_TEXTS, prose, add_conflicting_columns
from vacancymill.llm import queries
from vacancymill.operators.staging import materialize

DDL = "doc_id bigint, text string, lang string, source string, n_chars bigint"
QUERIES = [
    queries.page_main_text,
    queries.source_mix,
    queries.toxicity_scores,
    queries.edit_distance_copies,
    queries.personal_data_spans,
    queries.piece_segmentations,
    queries.document_quality,
    queries.training_sequences,
    queries.near_duplicates,
    corpus_pipeline.run,
]


def test_each_stage_transforms_previous_stage_output(spark, supplied):
    docs_df = queries.read_corpus_table(spark, supplied, "documents")
    snapshots = [docs_df.collect()]
    input_dtypes = docs_df.dtypes
    for _, apply_stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(apply_stage(spark, docs_df, supplied))
        snapshots.append(docs_df.drop("ids").collect())
    raw, filtered, deduplicated, redacted, mixed, encoded = snapshots

    assert set(filtered) < set(raw) and not any(" | " in row.text for row in filtered)
    shingle_sets = {
        row.doc_id: set(map(hash, brute_force.shingles(row.text))) for row in filtered
    }
    canonical_ids = set(
        brute_force.find_connected_components(
            shingle_sets, brute_force.are_near
        ).values()
    )
    assert sorted(deduplicated) == sorted(
        row for row in filtered if row.doc_id in canonical_ids
    )

    assert sorted(row.doc_id for row in redacted) == sorted(canonical_ids)
    assert any(brute_force.find_high_confidence_spans(row.text) for row in deduplicated)
    assert not any(brute_force.find_high_confidence_spans(row.text) for row in redacted)
    assert all(row.n_chars == len(row.text) for row in redacted)

    words_before_mix = sum(len(brute_force.words(row.text)) for row in redacted)
    words_after_mix = sum(len(brute_force.words(row.text)) for row in mixed)
    assert set(mixed) <= set(redacted) and words_after_mix == pytest.approx(
        1.5 * words_before_mix, rel=0.01
    )
    assert Counter(row.doc_id for row in encoded) == Counter(
        row.doc_id for row in mixed
    )
    assert all(row.round_trip and row.n_pieces for row in encoded)


@pytest.mark.parametrize(("name", "apply_stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows(spark, name, apply_stage):
    rows = [
        (n, text, None, None, None)
        for n, text in enumerate([*EDGE_CASE_TEXTS, prose(1)])
    ]
    docs_df = add_conflicting_columns(
        create_df_from_tuples(
            spark, DDL, [*rows, *rows, (None, prose(2), "en", "a", 3)]
        )
    )
    result_df = apply_stage(spark, docs_df, "unused")
    assert result_df.collect() and (
        result_df.dtypes == docs_df.dtypes or name == "sentencepiece"
    )


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_query_returns_no_rows_for_empty_tables(spark, supplied, tmp_path, query):
    for name in ("documents.parquet", "labels.parquet", "pages.parquet"):
        pq.write_table(
            pq.read_schema(f"{supplied}/{name}").empty_table(), tmp_path / name
        )
    assert query(spark, str(tmp_path)).collect() == []


def test_runs_without_package_installed_on_executors(supplied, tmp_path):
    script = f"""
import sys
sys.path.insert(0, {str(Path(corpus_pipeline.__file__).parent)!r})
from vacancymill.llm.queries import personal_data_spans
from vacancymill.session import build_session
assert personal_data_spans(build_session("local[2]"), {supplied!r}).where("spans != ''").count()
"""
    environment = {
        name: value for name, value in os.environ.items() if name != "PYTHONPATH"
    }
    command = [sys.executable, "-c", script]
    subprocess.run(command, cwd=tmp_path, env=environment, check=True, timeout=300)

"""PII detection and redaction tests. All addresses, numbers, names and credentials are fake."""

from __future__ import annotations

import hashlib
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import evaluate_expression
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
from vacancymill.llm.pii import fit_span_classifier, detect_pii_spans, redact_pii
from vacancymill.llm.pii_patterns import (
    HIGH_CONFIDENCE_KINDS,
    find_candidate_spans,
    certain_spans,
)
from vacancymill.llm.queries import personal_data_spans

REDACTIONS = {
    "😀 write to ann.b@mail.example.com.": "😀 write to [EMAIL].",
    "or ann [at] example [dot] org instead": "or [EMAIL] instead",
    "from 192.0.2.17 and 2001:db8:85a3::8a2e:370:7334": "from [IP] and [IP]",
    "pay with 4111 1111 1111 1111 now": "pay with [CARD] now",
    "mistyped 4111111111111112 5500005555555558": "mistyped [ACCOUNT] [ACCOUNT]",
    "ring +1 (202) 555-0143 198.51.100.123 too": "ring [PHONE] [IP] too",
    "call (202) 555-0143 or tel 030 5550 1234": "call [PHONE] or tel [PHONE]",
    "IBAN GB82 WEST 1234 5698 7654 32 please": "IBAN [IBAN] please",
    "ssn 078-05-1120": "ssn [SSN]",
    'token = "0123abcd4567ef890123abcd4567ef89"': 'token = "[SECRET]"',
    "ask Dr. Quillfeather or Maria Exampleton today": "ask Dr. [NAME] or [NAME] today",
}
NON_PII_TEXTS = [
    "commit 0123abcd4567ef890123abcd4567ef89 fixed it",
    "ISBN 9780000000019 and order 123456789012",
    "it weighs 123456789 kg since 01.02.2020",
    "in 2019 2020 2021 2022 under the General Public License, version 3.",
    "password = <your-password> at 300.1.2.999",
    "near Maria Street and Blue Mountains",
]


@pytest.fixture(scope="module")
def classifier(spark):
    return fit_span_classifier(
        documents(spark, [*REDACTIONS, *NON_PII_TEXTS, *EDGE_CASE_TEXTS] * 3)
    )


FRAGMENTS = [
    *"@.-+_ (é",
    "a",
    "b.c",
    "1",
    "25",
    "256",
    "007",
    "1.2",
    "4111111111111111",
    "55501",
]


@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
@settings(max_examples=1_500, deadline=None, database=None)
def test_high_confidence_spans_match_brute_force(text):
    assert certain_spans(text) == brute_force.find_high_confidence_spans(text)


@pytest.mark.parametrize(
    "unit", ["a", "1", "1.", "1 ", "a@", "@a.", "+1 ", "a-", "Ab ", "f:", "key="]
)
def test_scans_repetitive_text_in_linear_time(unit):
    text = unit * 100_000
    start_time = time.process_time()
    certain_spans(text)
    find_candidate_spans(text)
    assert time.process_time() - start_time < 5


def test_redacts_pii_without_false_positives(classifier):
    assert {text: classifier.redact(text) for text in REDACTIONS} == REDACTIONS
    assert list(map(classifier.redact, NON_PII_TEXTS)) == NON_PII_TEXTS


def test_contradicted_labeler_has_lower_estimated_sensitivity(spark, classifier):
    texts = [f"order 4111 1111 1111 1111 of {prose(seed, 3)}" for seed in range(200)]
    accuracies = fit_span_classifier(documents(spark, texts)).labelers
    sensitivity_by_labeler = dict(
        zip(accuracies.labelers, accuracies.sensitivity, strict=True)
    )
    assert (
        sensitivity_by_labeler["cue_word"]
        < 0.6
        < 0.9
        < sensitivity_by_labeler["check_digits"]
    )


def test_spans_use_code_point_offsets_without_truncating_long_text(spark, classifier):
    texts = [None, "", "😀" * 1_000_000 + " a@example.com"]
    spans = evaluate_expression(
        spark, detect_pii_spans("text", classifier), "text string", zip(texts)
    )
    assert spans == [[], [], [("email", 1_000_001, 1_000_014, True, 1.0)]]


def test_redaction_only_modifies_pii_spans(spark):
    docs_df, expected_df = (
        add_conflicting_columns(documents(spark, [*EDGE_CASE_TEXTS, *texts]))
        for texts in (REDACTIONS, REDACTIONS.values())
    )
    assert_same_rows(redact_pii(docs_df.union(docs_df)), expected_df.union(expected_df))


def test_classifier_fit_without_candidates_redacts_only_high_confidence_spans(spark):
    empty_classifier = fit_span_classifier(documents(spark, []))
    assert (
        empty_classifier.redact("a@example.com, ssn 078-05-1120")
        == "[EMAIL], ssn 078-05-1120"
    )


def test_detects_pii_spans_in_fixture_documents(spark, supplied):
    rows_by_id = collect_by_key(personal_data_spans(spark, supplied))
    for document in read_fixture_rows(supplied):
        row, text = rows_by_id[document["doc_id"]], document["text"]
        spans = [
            ":".join(map(str, span))
            for span in brute_force.find_high_confidence_spans(text)
        ]
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert list(row[1:5]) == [
            sum(s.startswith(kind) for s in spans) for kind in HIGH_CONFIDENCE_KINDS
        ]
        assert set(spans) <= set(row.spans.split(","))
        assert row.spans.count("secret") >= text.count('token = "')
        assert sum(map(str.isdigit, text)) > 2 or "@" in text or not row.spans

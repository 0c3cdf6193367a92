"""PII detection and redaction, with a span classifier trained by weak supervision.

High-recall patterns generate candidate spans, and regex, gazetteer and context labelers vote on
each. Expectation-maximisation estimates each labeler's accuracy from the votes on the whole corpus.
The resulting probabilities are soft labels for a logistic classifier, which accepts or rejects each
candidate. High-confidence spans, which match a strict pattern and validate, are always reported.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacancymill.functions.base import ColumnOrName
from vacancymill.llm.batches import map_texts, lengths_to_segment_ids
from vacancymill.llm.label_model import LabelModel, fit_label_model
from vacancymill.llm.logistic import CooMatrix, fit_logistic, sigmoid
from vacancymill.llm.pii_labelers import (
    FEATURE_COUNT,
    LABELERS,
    Mention,
    extract_votes_and_features,
)
from vacancymill.llm.pii_patterns import (
    PREFILTER_PATTERN,
    Span,
    find_candidate_spans,
    certain_spans,
    in_reading_order,
)
from vacancymill.operators.staging import materialize

_L2_PENALTY = 0.1


@dataclass(frozen=True)
class SpanClassifier:
    """A trained span classifier and the label model that produced its training labels."""

    labelers: LabelModel
    weights: np.ndarray
    bias: float
    min_probability: float

    def probability(self, text: str, span: Span) -> float:
        _, features = extract_votes_and_features(Mention.of(text, span))
        return float(sigmoid(self.bias + self.weights[features].sum()))

    def find(self, text: str) -> list[tuple[Span, bool, float]]:
        """Return ``(span, is_high_confidence, probability)`` tuples, ordered by position.

        An accepted candidate is dropped if it is fully contained in another reported span.
        """
        high_confidence = dict.fromkeys(certain_spans(text), 1.0)
        scores = {
            span: self.probability(text, span) for span in find_candidate_spans(text)
        } | high_confidence
        accepted, max_end = [], 0
        for span in sorted(
            scores,
            key=lambda span: (span.start, -span.end, span not in high_confidence),
        ):
            if span in high_confidence or (
                scores[span] >= self.min_probability and span.end > max_end
            ):
                accepted.append(span)
                max_end = max(max_end, span.end)
        accepted.sort(key=in_reading_order)
        return [(span, span in high_confidence, scores[span]) for span in accepted]

    def redact(self, text: str) -> str:
        return _mask_spans(text, (span for span, _, _ in self.find(text)))


def _mask_spans(text: str, spans: Iterable[Span]) -> str:
    parts, position = [], 0
    for span in spans:
        if span.start >= position:
            parts += [text[position : span.start], f"[{span.kind.upper()}]"]
        position = max(position, span.end)
    return "".join([*parts, text[position:]])


def _search_texts(
    texts: pa.Array, search_fn: Callable[[str], list], fields: list[tuple]
) -> pa.Array:
    """Return a list of structs per text. Only prefilter matches are converted to Python strings."""
    candidate_rows = pc.indices_nonzero(
        pc.match_substring_regex(texts, PREFILTER_PATTERN)
    )
    results = [[]] * len(texts)
    for row, text in zip(
        candidate_rows.to_pylist(), texts.take(candidate_rows).to_pylist(), strict=True
    ):
        results[row] = search_fn(text)
    return pa.array(results, pa.list_(pa.struct(fields)))


def _extract_training_examples(texts: pa.Array) -> pa.Array:
    def extract_examples(text: str) -> list:
        spans = dict.fromkeys([*certain_spans(text), *find_candidate_spans(text)])
        return [extract_votes_and_features(Mention.of(text, span)) for span in spans]

    int_list_type = pa.list_(pa.int32())
    return _search_texts(
        texts, extract_examples, [("votes", int_list_type), ("features", int_list_type)]
    )


def fit_span_classifier(
    docs: DataFrame,
    text_column: str = "text",
    min_probability: float = 0.5,
    max_examples: int = 50_000,
) -> SpanClassifier:
    """Train a span classifier on unlabelled ``docs``.

    Labeler accuracies are estimated from all candidates in the corpus. The classifier is fitted on
    at most ``max_examples`` distinct candidates, sampled so that vote combinations are roughly
    balanced. A corpus without candidates yields a classifier that adds no spans.
    """
    examples = map_texts(
        text_column,
        _extract_training_examples,
        "array<struct<votes:array<int>,features:array<int>>>",
    )
    examples_df = materialize(docs.select(F.inline(examples)))
    label_model = fit_label_model(
        examples_df, F.col("votes"), list(LABELERS), symmetric=True
    )

    # The counts are safe to broadcast: one row per vote combination, a few hundred at most.
    with_counts_df = examples_df.distinct().join(
        F.broadcast(examples_df.groupBy("votes").count()), "votes"
    )
    sampling_key = F.shiftrightunsigned(F.xxhash64("features"), 32).cast(
        "double"
    ) * F.col("count")
    sample = (
        with_counts_df.orderBy(sampling_key, "features", "votes")
        .limit(max_examples)
        .toArrow()
    )
    if not len(sample):
        return SpanClassifier(
            label_model, np.zeros(FEATURE_COUNT), -np.inf, min_probability
        )

    votes = pc.list_flatten(sample["votes"]).to_numpy().reshape(len(sample), -1)
    # A candidate with no positive votes is a negative example.
    targets = label_model.posterior(votes) * (votes > 0).any(axis=1)
    rows = lengths_to_segment_ids(pc.list_value_length(sample["features"]).to_numpy())
    columns = pc.list_flatten(sample["features"]).to_numpy().astype(np.intp)
    features = CooMatrix(
        rows, columns, np.ones(len(rows)), (len(sample), FEATURE_COUNT)
    )
    weights, bias = fit_logistic(features, targets, np.ones(len(sample)), _L2_PENALTY)
    return SpanClassifier(label_model, weights, bias, min_probability)


def detect_pii_spans(text: ColumnOrName, classifier: SpanClassifier) -> Column:
    """Return an array of ``(kind, start, end, certain, probability)`` structs, ordered by position.

    Offsets are in code points, and ``end`` is exclusive. A null or empty text has no spans.
    """
    fields = [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]
    fields += [("certain", pa.bool_()), ("probability", pa.float64())]

    def find_spans(text: str) -> list:
        return [
            (*span, is_high_confidence, score)
            for span, is_high_confidence, score in classifier.find(text)
        ]

    return_type = "array<struct<kind:string,start:int,end:int,certain:boolean,probability:double>>"
    return map_texts(
        text, lambda texts: _search_texts(texts, find_spans, fields), return_type
    )


def redact_pii(
    docs: DataFrame, classifier: SpanClassifier | None = None, text_column: str = "text"
) -> DataFrame:
    """Replace each PII span in ``docs`` with a placeholder for its kind, such as ``[EMAIL]``.

    If ``classifier`` is omitted, one is trained on ``docs``. Overlapping spans share a placeholder.
    Nulls and all rows, including duplicates, are preserved. No other column is read or changed.
    """
    classifier = classifier or fit_span_classifier(docs, text_column)

    def redact(texts: pa.Array) -> pa.Array:
        candidate_mask = pc.match_substring_regex(texts, PREFILTER_PATTERN)
        redacted = [
            classifier.redact(text) for text in texts.filter(candidate_mask).to_pylist()
        ]
        return pc.replace_with_mask(
            texts, candidate_mask, pa.array(redacted, texts.type)
        )

    redacted = map_texts(text_column, redact, "string")
    return docs.withColumn(
        text_column, F.when(F.col(text_column).isNotNull(), redacted)
    )

"""Quality filtering by weak supervision.

Each rule votes that a document is good or bad, or abstains. Expectation-maximisation over the
votes on the whole corpus estimates each rule's accuracy, and documents are filtered on their
posterior probability of being good. A single noisy rule therefore cannot override reliable ones.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacancymill.llm.label_model import ABSTAIN, NO, YES, LabelModel, fit_label_model
from vacancymill.llm.quality_signals import quality_signals
from vacancymill.operators.staging import materialize

Rules = Callable[[Column], Mapping[str, Column]]

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50


def vote(is_good: Column, is_bad: Column) -> Column:
    """Build a rule's vote column, which abstains where both conditions are false or null."""
    return F.when(is_bad, NO).when(is_good, YES).otherwise(ABSTAIN)


def default_rules(signals: Column) -> dict[str, Column]:
    """Return vote columns for ten common heuristics, given the ``quality_signals`` struct."""

    def ratio(numerator: str, denominator: str) -> Column:
        return F.try_divide(signals[numerator], signals[denominator])

    def prefer_low(value: Column, good: float, bad: float) -> Column:
        return vote(value <= good, value > bad)

    def prefer_high(value: Column, good: float, bad: float) -> Column:
        return vote(value >= good, value < bad)

    mean_word_length = ratio("word_chars", "n_words")
    is_latin = ratio("n_ascii_letters", "n_letters") > 0.5
    return {
        "few_symbols": prefer_low(ratio("n_symbols", "n_words"), good=0.02, bad=0.1),
        "few_capitals": prefer_low(
            ratio("n_capitals", "n_letters"), good=0.15, bad=0.5
        ),
        "few_digits": prefer_low(ratio("n_digits", "word_chars"), good=0.05, bad=0.25),
        "few_repeated_lines": prefer_low(
            ratio("n_dup_lines", "n_lines"), good=0.1, bad=0.4
        ),
        "few_repeated_phrases": prefer_low(
            ratio("n_repeat_words", "n_words"), good=0.15, bad=0.35
        ),
        "mostly_letters": prefer_high(
            ratio("n_letters", "word_chars"), good=0.9, bad=0.75
        ),
        "mostly_real_words": prefer_high(
            ratio("n_lettered_words", "n_words"), good=0.9, bad=0.8
        ),
        "closed_lines": prefer_high(
            ratio("n_closed_lines", "n_lines"), good=0.8, bad=0.12
        ),
        "stop_words": prefer_high(
            F.when(is_latin, ratio("n_stop_words", "n_words")), good=0.08, bad=0.02
        ),
        "word_length": vote(
            mean_word_length.between(3.5, 7), ~mean_word_length.between(3, 10)
        ),
    }


def fails_hard_filters(signals: Column) -> Column:
    """Flag texts that are too short or too repetitive to keep, regardless of the votes."""
    n_words = signals["n_words"]
    return (n_words < MIN_WORDS) | (
        100 * signals["n_repeat_words"] > MAX_REPEATED_PERCENT * n_words
    )


def _fit_from_votes(df: DataFrame, votes: Mapping[str, Column]) -> LabelModel:
    return fit_label_model(df, F.array(*votes.values()), list(votes))


def fit_rule_accuracies(
    docs: DataFrame, rules: Rules = default_rules, text_column: str = "text"
) -> LabelModel:
    """Estimate each rule's accuracy on good and on bad documents, using all of ``docs``."""
    signals_df = docs.select(quality_signals(text_column).alias("signals"))
    return _fit_from_votes(signals_df, rules(F.col("signals")))


def assess_quality(
    docs: DataFrame,
    rules: Rules = default_rules,
    min_probability: float = 0.5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, signals, ``votes``, ``quality``, ``base_failed`` and ``kept``.

    ``quality`` is the probability that the document is good. The texts are scanned once. A null or
    blank text has no words and fails the hard filters. Duplicate rows and null ids are scored
    normally, other columns are ignored, and empty input yields no rows.
    """
    signals_df = materialize(
        docs.select(
            F.col(id_column).alias("id"), quality_signals(text_column).alias("signals")
        )
    )
    votes = rules(F.col("signals"))
    base_failed = fails_hard_filters(F.col("signals"))
    quality = _fit_from_votes(signals_df, votes).posterior_column(list(votes.values()))
    return signals_df.select(
        F.col("id").alias(id_column),
        "signals.*",
        F.struct(*(rule_vote.alias(name) for name, rule_vote in votes.items())).alias(
            "votes"
        ),
        quality.alias("quality"),
        base_failed.alias("base_failed"),
    ).withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= min_probability))


def filter_by_quality(
    docs: DataFrame,
    rules: Rules = default_rules,
    min_probability: float = 0.5,
    model: LabelModel | None = None,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that :func:`assess_quality` marks as ``kept``, with all columns unchanged.

    No text is shuffled: one scan fits the accuracies, unless ``model`` is given, and one filters.
    """
    model = model or fit_rule_accuracies(docs, rules, text_column)
    signals = quality_signals(text_column)
    votes = rules(signals)
    quality = model.posterior_column([votes[name] for name in model.labelers])
    return docs.where(~fails_hard_filters(signals) & (quality >= min_probability))

"""A toxicity classifier on character n-grams (Wang and Manning, "Baselines and Bigrams", 2012).

Naive Bayes log-count ratios measure how much more likely an n-gram is in toxic than in harmless
texts. They scale the features of a logistic regression, so informative n-grams need only a few
examples to gain weight, while other n-grams need many.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacancymill.functions.base import ColumnOrName
from vacancymill.llm.batches import (
    TokenizedTexts,
    build_character_table,
    code_points,
    list_array,
    map_texts,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    iter_slices,
    sorted_distinct,
    struct_array,
    sanitize_text,
)
from vacancymill.llm.bookkeeping import coalesce_for_write
from vacancymill.llm.logistic import CooMatrix, RowSparseMatrix, fit_logistic, sigmoid
from vacancymill.operators.staging import materialize_with_metrics

_HASH_BITS = 22
_HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_SLICE_BYTES = 2**20


@dataclass(frozen=True)
class CharNgramHasher:
    """Hashes the n-grams of lowercase alphanumeric runs, with a boundary marker at each end."""

    shortest: int = 3
    longest: int = 8

    def of_words(self, vocabulary: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the word ids and hash buckets of all n-grams, one n-gram length at a time."""
        codepoints, offsets = code_points(
            pc.binary_join_element_wise("", vocabulary, "", " ")
        )
        is_word_char = build_character_table(
            codepoints, lambda c: unicodedata.category(c)[0] in "LMN"
        )[codepoints]
        symbols = (codepoints * is_word_char).astype(np.uint64) + np.uint64(1)
        word_ids = lengths_to_segment_ids(np.diff(offsets))
        starts = np.flatnonzero(is_word_char[1:])
        hashes = symbols.take(starts) * _HASH_FACTOR
        for length in range(2, self.longest + 1):
            ends = starts + (length - 1)
            hashes = (
                (hashes ^ hashes >> np.uint64(29)) + symbols.take(ends)
            ) * _HASH_FACTOR
            if length >= self.shortest:
                yield word_ids.take(starts), (
                    hashes >> np.uint64(64 - _HASH_BITS)
                ).astype(np.int64)
            extendable = is_word_char.take(ends).nonzero()[0]
            starts = starts.take(extendable)
            hashes = hashes.take(extendable)

    def present(self, texts: pa.Array) -> np.ndarray:
        """Return the hash bucket of each n-gram, once per text that contains it."""
        words = TokenizedTexts.of(pc.utf8_lower(texts))
        row_word_pairs = sorted_distinct(
            lengths_to_segment_ids(words.counts) << 32 | words.ids
        )
        row_bucket_pairs = []
        for word_ids, buckets in self.of_words(words.vocabulary):
            rows, ngram_indices = _expand_words_to_ngrams(
                row_word_pairs >> 32,
                row_word_pairs & 0xFFFFFFFF,
                word_ids,
                len(words.vocabulary),
            )
            row_bucket_pairs.append(
                sorted_distinct(rows << _HASH_BITS | buckets.take(ngram_indices))
            )
        return np.concatenate(row_bucket_pairs) % 2**_HASH_BITS


def _expand_words_to_ngrams(
    rows: np.ndarray, word_ids: np.ndarray, ngram_word_ids: np.ndarray, vocab_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Expand each word occurrence into its n-grams. ``ngram_word_ids`` must be sorted."""
    ngrams_per_word = np.bincount(ngram_word_ids, minlength=vocab_size)
    lengths = ngrams_per_word.take(word_ids)
    return np.repeat(rows, lengths), concat_ranges(
        lengths_to_offsets(ngrams_per_word).take(word_ids), lengths
    )


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic regression on selected n-gram ``buckets``, scaled by their log-count ``ratios``."""

    grams: CharNgramHasher
    buckets: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    @cached_property
    def _column_of(self) -> np.ndarray:
        columns = np.full(2**_HASH_BITS, -1, np.int32)
        columns[self.buckets] = np.arange(len(self.buckets))
        return columns

    def features(self, texts: pa.Array) -> CooMatrix:
        """Return ``log1p(count) * ratio`` features. Harmless text does not dilute toxic n-grams."""
        words = TokenizedTexts.of(pc.utf8_lower(texts))
        word_features = []
        for word_ids, buckets in self.grams.of_words(words.vocabulary):
            feature_ids = self._column_of.take(buckets)
            word_features.append(
                word_ids[feature_ids >= 0] << 32 | feature_ids[feature_ids >= 0]
            )
        word_features = np.sort(np.concatenate(word_features))
        rows, ngram_indices = _expand_words_to_ngrams(
            lengths_to_segment_ids(words.counts),
            words.ids,
            word_features >> 32,
            len(words.vocabulary),
        )
        cells, counts = np.unique(
            rows << 32 | word_features.take(ngram_indices) & 0xFFFFFFFF,
            return_counts=True,
        )
        rows, columns = cells >> 32, cells & 0xFFFFFFFF
        values = np.log1p(counts) * self.ratios[columns]
        return CooMatrix(rows, columns, values, (len(texts), len(self.buckets)))

    def probabilities(self, texts: pa.Array) -> pa.Array:
        return pa.array(sigmoid(self.features(texts).times(self.weights) + self.bias))


def fit_toxicity_model(
    labelled: DataFrame,
    label_column: str = "toxic",
    text_column: str = "text",
    hasher: CharNgramHasher = CharNgramHasher(),
    min_g_statistic: float = 11.0,
    max_fit_rows: int = 20_000,
    penalty: float = 10.0,
) -> ToxicityModel:
    """Train a classifier on texts labelled 0 for harmless and nonzero for toxic.

    Ratios are computed over all distinct labelled texts. The model keeps every n-gram whose
    G statistic is at least ``min_g_statistic``, so only the hash space bounds its size. The
    regression is fitted on a hash sample of at most ``max_fit_rows`` rows, half for each label.

    Null labels are ignored and null text is treated as empty. Duplicate rows count once in the
    ratios but keep their full weight in the regression. With no labelled rows, all texts score 0.5.
    """
    labelled, metrics = materialize_with_metrics(
        labelled.where(F.col(label_column).isNotNull()).select(
            sanitize_text(text_column).alias("text"),
            F.col(label_column).cast("boolean").alias("toxic"),
        ),
        toxic=F.count_if("toxic"),
    )
    class_counts = (metrics["row_count"] - metrics["toxic"], metrics["toxic"])
    deduplicated, distinct_counts = _deduplicate_texts(labelled, class_counts)
    buckets, ratios = _select_informative_ngrams(
        deduplicated, distinct_counts, hasher, min_g_statistic
    )
    untrained = ToxicityModel(hasher, buckets, ratios, np.zeros(len(buckets)), 0.0)
    sample = _sample_training_rows(
        labelled, deduplicated, untrained, class_counts, max_fit_rows
    )
    weights, bias = fit_logistic(*sample, penalty)
    return replace(untrained, weights=weights, bias=bias)


def _deduplicate_texts(
    labelled: DataFrame, class_counts: tuple[int, int]
) -> tuple[DataFrame, tuple[int, int]]:
    """Return the distinct texts per label and their class counts. Duplicates add no evidence."""
    keys = ["digest", "toxic"]
    hashed = labelled.withColumn("digest", F.unhex(F.sha2("text", 256)))
    duplicate_counts = hashed.groupBy(keys).agg((F.count("*") - 1).alias("spare"))
    duplicate_keys, removed_counts = materialize_with_metrics(
        coalesce_for_write(duplicate_counts.where("spare > 0")),
        harmless=F.expr("nvl(sum(if(toxic, 0, spare)), 0)"),
        toxic=F.expr("nvl(sum(if(toxic, spare, 0)), 0)"),
    )
    unique_rows = hashed.join(duplicate_keys, keys, "left_anti")
    deduplicated_rows = hashed.join(duplicate_keys, keys, "left_semi").distinct()
    distinct_counts = (
        class_counts[0] - removed_counts["harmless"],
        class_counts[1] - removed_counts["toxic"],
    )
    return unique_rows.union(deduplicated_rows).drop("digest"), distinct_counts


def _select_informative_ngrams(
    labelled: DataFrame,
    class_counts: tuple[int, int],
    hasher: CharNgramHasher,
    min_g_statistic: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets that reach ``min_g_statistic`` and their smoothed log-count ratios."""

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, 2**_HASH_BITS), np.int32)
        for batch in batches:
            for label, counts_for_label in enumerate(counts):
                texts = batch["text"].filter(pc.equal(batch["toxic"], bool(label)))
                for row_slice in iter_slices(texts, _SLICE_BYTES):
                    np.add.at(
                        counts_for_label, hasher.present(texts[row_slice]), np.int32(1)
                    )
        buckets = np.flatnonzero(counts[0] | counts[1])
        yield pa.record_batch(
            [buckets, *counts[:, buckets]], names=["bucket", "harmless", "toxic"]
        )

    bucket_counts = labelled.mapInArrow(
        count_ngrams, "bucket long, harmless int, toxic int"
    ).groupBy("bucket")
    bucket_counts = bucket_counts.agg(
        F.sum("harmless").alias("harmless"), F.sum("toxic").alias("toxic")
    )

    def x_log_x(value: Column) -> Column:
        return value * F.log(F.greatest(value, F.lit(1)))

    def log_likelihood(harmless: Column, toxic: Column) -> Column:
        return x_log_x(harmless) + x_log_x(toxic) - x_log_x(harmless + toxic)

    harmless = F.col("harmless")
    toxic = F.col("toxic")
    split_log_likelihood = log_likelihood(harmless, toxic) + log_likelihood(
        class_counts[0] - harmless, class_counts[1] - toxic
    )
    g_statistic = 2 * (split_log_likelihood - log_likelihood(*map(F.lit, class_counts)))
    ratio = F.log((toxic + 1) / (class_counts[1] + 2)) - F.log(
        (harmless + 1) / (class_counts[0] + 2)
    )
    selected = bucket_counts.where(g_statistic >= min_g_statistic).select(
        "bucket", ratio.alias("ratio")
    )
    selected = selected.toArrow().sort_by("bucket")
    return selected["bucket"].to_numpy(), selected["ratio"].to_numpy()


def _sample_training_rows(
    labelled: DataFrame,
    deduplicated: DataFrame,
    model: ToxicityModel,
    class_counts: tuple[int, int],
    max_rows: int,
) -> tuple[RowSparseMatrix, np.ndarray, np.ndarray]:
    """Sample up to ``max_rows`` rows and return features, labels and inverse probability weights.

    Duplicates of a text are collapsed into one row whose sampling probability grows with their
    count, so a heavily duplicated text keeps its true weight without displacing other texts.
    """

    def featurise(texts: pa.Array) -> pa.Array:
        batch_features = model.features(texts)
        offsets = lengths_to_offsets(
            np.bincount(batch_features.rows, minlength=len(texts))
        )
        return struct_array(
            columns=list_array(batch_features.columns.astype(np.int32), offsets),
            values=list_array(batch_features.values.astype(np.float32), offsets),
        )

    sample_rates = [min(1.0, max_rows / 2 / max(count, 1)) for count in class_counts]
    sample_rate = F.when(F.col("toxic"), sample_rates[1]).otherwise(sample_rates[0])
    scaled_hash = F.shiftrightunsigned(F.xxhash64("text"), 11) / 2**53 / sample_rate
    hashed_rows = labelled.withColumn("draw", scaled_hash)
    texts = deduplicated.withColumn("draw", scaled_hash)
    features = map_texts(
        "text", featurise, "columns array<int>, values array<float>", _SLICE_BYTES
    )
    keys = ["draw", "toxic"]
    sampled_keys = (
        hashed_rows.groupBy(keys)
        .agg(F.count("*").alias("copies"))
        .where("draw < copies")
    )
    sampled_keys = sampled_keys.orderBy(F.col("draw") / F.col("copies"), *keys).limit(
        max_rows
    )
    sample = texts.join(F.broadcast(sampled_keys), keys).select(
        *keys, "copies", features.alias("found")
    )
    sample = sample.select(*keys, "copies", "found.*").toArrow()
    order = pc.sort_indices(sample, [(key, "ascending") for key in keys]).to_numpy()

    # The rows are views of the collected buffers, so the features are in memory only once.
    columns, values = (
        [row.values.to_numpy() for row in sample[n]] for n in ("columns", "values")
    )
    rows = [(columns[index], values[index]) for index in order]
    labels, frequencies = (
        sample[name].to_numpy().astype(int)[order] for name in ("toxic", "copies")
    )
    matrix = RowSparseMatrix(rows, (len(rows), len(model.buckets)))
    return matrix, labels, np.maximum(1 / np.take(sample_rates, labels), frequencies)


def toxicity_score(text: ColumnOrName, model: ToxicityModel) -> Column:
    """Return the probability that a whole text is toxic. Null or empty text gets the baseline."""
    return map_texts(text, model.probabilities, "double", _SLICE_BYTES)

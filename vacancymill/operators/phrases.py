"""Phrase matching that scales to any vocabulary size by using a token join instead of a regex."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacancymill.functions.text import fold_case, mentions, split_words
from vacancymill.operators.frames import first_per_key
from vacancymill.operators.staging import materialize, materialize_with_metrics

BROADCAST_THRESHOLD_BYTES = 128 * 2**20
_ROW_OVERHEAD_BYTES = 100


def _distinct_tokens(folded_col: str, with_symbols: bool) -> Column:
    """Return distinct ASCII alphanumeric tokens and, optionally, other non-space characters."""
    words = F.array_except(split_words(folded_col, "0-9"), F.array(F.lit("")))
    symbols = F.regexp_extract_all(folded_col, F.lit("[^a-z0-9 ]"), 0)
    return F.array_union(words, symbols) if with_symbols else words


def _index_by_rarest_token(vocabulary_df: DataFrame) -> DataFrame:
    """Index each phrase by whichever of its tokens is least frequent in the vocabulary.

    A text can only match a phrase if it contains all of the phrase's tokens. Joining on the rarest
    one prevents a word shared by thousands of phrases from inflating the candidate set. Symbols
    appear in many texts, so they are only used for phrases with no words.
    """
    tokens_df = materialize(
        vocabulary_df.select("name", fold_case("name").alias("folded"))
        .distinct()
        .withColumn("token", F.explode(_distinct_tokens("folded", with_symbols=True)))
        .withColumn("is_symbol", ~F.col("token").rlike("[a-z0-9]"))
    )
    token_counts_df = tokens_df.join(
        materialize(tokens_df.groupBy("token").count()), "token"
    )
    order_by = ["is_symbol", "count", F.desc(F.length("token")), "token"]
    return first_per_key(token_counts_df, ["name"], order_by).drop("count")


def match_phrases(
    documents_df: DataFrame,
    key: str,
    text: Column,
    vocabulary_df: DataFrame,
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Return one row per document (unique ``key``) and matching vocabulary ``name``.

    Phrases are matched independently, as in :func:`mentions`. A vocabulary of up to
    ``broadcast_bytes`` is broadcast to avoid shuffling the texts. A larger one is joined to the
    texts' tokens, and the texts are shuffled once to verify the candidates.
    """
    index_df, metrics = materialize_with_metrics(
        _index_by_rarest_token(vocabulary_df),
        size=F.sum(F.octet_length("name") * 3 + _ROW_OVERHEAD_BYTES),
        has_symbols=F.bool_or("is_symbol"),
    )
    texts_df = documents_df.select(key, fold_case(text).alias("text"))
    tokens_df = texts_df.withColumn(
        "token", F.explode(_distinct_tokens("text", metrics["has_symbols"]))
    )
    if (metrics["size"] or 0) <= broadcast_bytes:
        candidates_df = tokens_df.join(F.broadcast(index_df), "token")
    else:
        candidates_df = (
            tokens_df.drop("text").join(index_df, "token").join(texts_df, key)
        )

    is_single_word = F.expr("folded = token AND NOT is_symbol")
    is_match = is_single_word | mentions(F.col("text"), F.col("folded"))
    return candidates_df.where(is_match).select(key, "name")


def find_phrases(
    documents_df: DataFrame,
    key: str,
    text: Column,
    vocabulary_df: DataFrame,
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Aggregate :func:`match_phrases` into sorted ``names`` per document, empty if none match."""
    return (
        match_phrases(documents_df, key, text, vocabulary_df, broadcast_bytes)
        .unionByName(documents_df.select(key), allowMissingColumns=True)
        .groupBy(key)
        .agg(F.sort_array(F.collect_list("name")).alias("names"))
    )

"""Corpus pipeline from raw documents to token IDs: filter, deduplicate, redact, mix and encode.

Each stage consumes the full output of the previous one. All stages except the last preserve their
input columns, regardless of column names, and every stage accepts an empty DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vacancymill.llm import minhash, pieces, pii, quality, queries
from vacancymill.operators.staging import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop likely low-quality documents and those with null or very short text."""
    return quality.filter_by_quality(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest ID per cluster."""
    return minhash.drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders like ``[EMAIL]`` and recompute ``n_chars``; preserve nulls."""
    redacted_df = pii.redact_pii(docs)
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so each source contributes its target share of words."""
    return queries.plan_source_mix(docs).take(docs, queries.MIX_BUDGET)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Compute the n-best SentencePiece segmentations per row. Null text yields no tokens."""
    return pieces.segment_documents(docs, pieces.load_vocabulary(spark))


STAGES = [
    ("quality", filter_quality),
    ("near_dedup", drop_near_copies),
    ("pii", redact_personal_data),
    ("mix", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    for _, apply_stage in STAGES:
        docs = materialize(apply_stage(spark, docs, sf_dir))
    return docs

"""Queries that run the corpus operators with production settings on a directory of tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vacancymill.llm import (
    edit_embedding,
    minhash,
    mixing,
    pieces,
    pii,
    quality,
    style_tree,
    token_shards,
    toxicity,
)
from vacancymill.llm.pii_patterns import HIGH_CONFIDENCE_KINDS
from vacancymill.llm.selection import filter_by_ids
from vacancymill.operators.staging import new_scratch_path
from vacancymill.sources import files

MIX_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MIX_MAX_EPOCHS = 2
TOXICITY_THRESHOLD = 0.3

_SMALL_TABLE_BYTES = 64 * 2**20


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<table_name>.parquet``, repartitioning a single small file so all cores are used."""
    df = spark.read.parquet(f"{data_dir.rstrip('/')}/{table_name}.parquet")
    if files.is_small_input(df, 2, _SMALL_TABLE_BYTES):
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df


def page_main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract each page's main content, removing site boilerplate, ads and comments."""
    main_text_df = style_tree.extract_main_text(
        read_corpus_table(spark, sf_dir, "pages")
    )
    return main_text_df.withColumn("n_chars", F.length("text").cast("long"))


def plan_source_mix(docs: DataFrame) -> mixing.MixPlan:
    return mixing.plan_mix(
        docs, mixing.cyclic_weights(MIX_WEIGHTS), [MIX_BUDGET], MIX_MAX_EPOCHS
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's word allocation in the training mix, with its source's target."""
    allocation_df = plan_source_mix(
        read_corpus_table(spark, sf_dir, "documents")
    ).allocation()
    return allocation_df.selectExpr(
        "id AS doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, holding out 25% of the labels for testing."""
    docs = read_corpus_table(spark, sf_dir, "documents").select("doc_id", "text")
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labels_df = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", "toxic")
    labels_df = labels_df.where(~is_held_out)
    train_df = filter_by_ids(docs, labels_df, "doc_id").join(labels_df, "doc_id")
    score = toxicity.toxicity_score("text", toxicity.fit_toxicity_model(train_df))
    scored_df = docs.select(
        "doc_id", is_held_out.alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def edit_distance_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate documents whose edit distance is at most 10% of their length."""
    return edit_embedding.cluster_by_edit_distance(
        read_corpus_table(spark, sf_dir, "documents")
    )


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the high-confidence ones."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    spans = pii.detect_pii_spans("text", pii.fit_span_classifier(docs))
    spans_df = docs.select("doc_id", spans.alias("found"))
    spans_df = spans_df.withColumn(
        "base", F.expr("filter(found, span -> span.certain)")
    )

    def format_spans(spans_column: str) -> Column:
        formatted = F.transform(
            spans_column, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    def count_spans(kind: str) -> Column:
        return F.size(F.filter("base", lambda span: span["kind"] == kind)).cast("long")

    return spans_df.select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in HIGH_CONFIDENCE_KINDS),
        F.sha2(format_spans("base"), 256).alias("base_sha256"),
        format_spans("found").alias("spans"),
    )


def piece_segmentations(
    spark: SparkSession, sf_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's four best SentencePiece segmentations, with a round-trip check."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    return pieces.segment_documents(docs, pieces.load_vocabulary(spark, model_path))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's main quality signals, quality score and filter decision."""
    return quality.assess_quality(read_corpus_table(spark, sf_dir, "documents")).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "quality"),
    )


def training_sequences(
    spark: SparkSession, sf_dir: str, ranks_path: str | None = None
) -> DataFrame:
    """Write all documents to binary shards as shuffled token id sequences and read them back."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    vocabulary = token_shards.BpeVocabulary.load(spark, ranks_path)
    shards = token_shards.write_token_shards(
        docs, new_scratch_path(spark, "shards"), vocabulary
    )
    return token_shards.read_sequences(spark, shards)


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether deduplication keeps it."""
    return minhash.cluster_near_duplicates(
        read_corpus_table(spark, sf_dir, "documents")
    )

"""Shared model utilities: the train/test split, text features and model persistence."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacancymill.functions.base import ColumnOrName
from vacancymill.functions.text import split_words

TRAIN = "train"
TEST = "test"
UNLABELED = "unlabeled"

# Spark's solvers require an iteration limit. This one is so high that they stop on tolerance alone.
UNLIMITED_ITERATIONS = 2**31 - 1

_HASH_BUCKETS_PER_TOKEN = 8


@dataclass(frozen=True)
class Predictions:
    """A model's predictions and test score. The score is ``None`` if the test set is empty."""

    rows: DataFrame
    test_score: float | None


def is_held_out() -> Column:
    """Check whether a posting is in the deterministic holdout set (about 20% of postings)."""
    return F.col("job_id").endswith("0") | F.col("job_id").endswith("5")


def assign_split(is_labeled: Column) -> Column:
    return (
        F.when(is_labeled & is_held_out(), TEST)
        .when(is_labeled, TRAIN)
        .otherwise(UNLABELED)
    )


def in_split(split: str) -> Column:
    return F.col("split") == split


def words(text_col: str) -> Column:
    """Split a text column into lowercase words. Null text yields an empty array."""
    return F.array_remove(split_words(F.coalesce(text_col, F.lit(""))), "")


def feature_token(name: str, *values: ColumnOrName) -> Column:
    """Build a feature token such as ``country=us``, which is distinct from any word token."""
    return F.concat(F.lit(f"{name}="), F.concat_ws("/", *values))


def feature_tokens(name: str, values: Column) -> Column:
    return F.transform(values, lambda value: feature_token(name, value))


def choose_num_features(df: DataFrame, tokens_col: str) -> int:
    """Choose a feature vector size that scales with the vocabulary to keep hash collisions rare."""
    vocab_size = (
        df.select(F.explode(tokens_col)).agg(F.approx_count_distinct("col")).first()[0]
    )
    return 1 << (_HASH_BUCKETS_PER_TOKEN * vocab_size).bit_length()


def save_and_reload(model: PipelineModel, path: str) -> PipelineModel:
    """Save the model to a new directory and reload it, so predictions use the persisted model."""
    model.save(path)
    return PipelineModel.load(path)

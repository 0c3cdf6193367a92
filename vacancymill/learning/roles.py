"""Trains a role classifier on stored LLM labels, so that classification uses no LLM quota."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacancymill.functions.base import collection_literal
from vacancymill.learning.common import (
    TEST,
    TRAIN,
    Predictions,
    in_split,
    save_and_reload,
    assign_split,
    feature_token,
    feature_tokens,
    words,
)
from vacancymill.operators.staging import materialize_with_metrics
from vacancymill.rules import Role

_NUM_FEATURES = 2**15
_SMOOTHING = 0.1


def _with_tokens(postings: DataFrame) -> DataFrame:
    category = F.array(feature_token("category", "category"))
    return postings.withColumn(
        "tokens",
        F.concat(
            feature_tokens("title", words("title")), words("description"), category
        ),
    )


def fit_role_model(train: DataFrame) -> PipelineModel | None:
    """Fit Naive Bayes on hashed tokens, which takes one pass and yields a fixed-size model.

    The complement variant (Rennie et al., 2003) reduces bias towards the majority classes.
    ``train`` must only contain labels from the list of roles.
    """
    labels = sorted(train.agg(F.collect_set("role_type")).first()[0])
    if not labels:
        return None
    label_index = (
        F.array_position(
            collection_literal(labels, "array<string>"), F.col("role_type")
        )
        - 1
    )
    stages = [
        HashingTF(
            inputCol="tokens",
            outputCol="features",
            numFeatures=_NUM_FEATURES,
            binary=True,
        ),
        NaiveBayes(
            modelType="complement",
            smoothing=_SMOOTHING,
            probabilityCol="",
            rawPredictionCol="",
        ),
        IndexToString(inputCol="prediction", outputCol="predicted_role", labels=labels),
    ]
    return Pipeline(stages=stages).fit(
        _with_tokens(train).withColumn("label", label_index)
    )


def predict_roles(postings: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add ``predicted_role`` from title, description and category; null without a model."""
    if model is None:
        return postings.withColumn("predicted_role", F.lit(None).cast("string"))
    return model.transform(_with_tokens(postings)).select(
        *postings.columns, "predicted_role"
    )


def learn_roles(
    silver: DataFrame, roles: Sequence[Role], model_path: str
) -> Predictions:
    """Fit and save a classifier, then return each posting's prediction and the test accuracy."""
    is_labeled = F.col("role_type").isin([role.label for role in roles])
    postings = silver.withColumn("split", assign_split(is_labeled))
    model = fit_role_model(postings.where(in_split(TRAIN)))
    predictions = predict_roles(postings, model and save_and_reload(model, model_path))
    results, metrics = materialize_with_metrics(
        predictions.selectExpr(
            "job_id",
            "split",
            "predicted_role",
            "int(predicted_role = role_type) AS hit",
        ),
        accuracy=F.avg(F.when(in_split(TEST), F.col("hit"))),
    )
    return Predictions(results.drop("hit"), metrics["accuracy"])

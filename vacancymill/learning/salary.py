"""Estimates each posting's salary with a model trained on employer-reported salaries."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacancymill.functions.measures import salary_midpoint
from vacancymill.functions.skills import distinct_skills, lowercase_names
from vacancymill.learning.common import (
    TEST,
    TRAIN,
    UNLIMITED_ITERATIONS,
    Predictions,
    choose_num_features,
    in_split,
    save_and_reload,
    assign_split,
    feature_token,
    feature_tokens,
    words,
)
from vacancymill.operators.staging import materialize, materialize_with_metrics
from vacancymill.reports.salaries import OUTLIER_FACTOR

_TOLERANCE = 1e-4

# Ridge penalty strength as an equivalent row count, so its effect decreases as the data grows.
_PRIOR_ROWS = 2.0


def _with_tokens(postings: DataFrame) -> DataFrame:
    region = F.trim(F.substring_index("location", ",", -1))
    categorical_tokens = [
        feature_token(name, name)
        for name in ("country", "category", "role_type", "work_type")
    ]
    tokens = F.concat(
        F.array(*categorical_tokens, feature_token("region", "country", region)),
        feature_tokens("title", words("title")),
        feature_tokens("skill", lowercase_names(distinct_skills())),
    )
    return postings.withColumn("tokens", tokens)


def fit_salary_model(train: DataFrame) -> PipelineModel | None:
    """Fit a ridge regression of log salary on tokens, excluding outliers (hourly rates, typos)."""
    train = train.withColumn("pay", salary_midpoint())
    medians = materialize(
        train.groupBy("country").agg(F.percentile_approx("pay", 0.5).alias("median"))
    )
    examples, metrics = materialize_with_metrics(
        _with_tokens(train)
        .join(medians, "country")
        .where(f"pay BETWEEN median / {OUTLIER_FACTOR} AND median * {OUTLIER_FACTOR}")
        .selectExpr("tokens", "ln(pay) AS label")
    )
    if not metrics["row_count"]:
        return None
    num_features = choose_num_features(examples, "tokens")
    stages = [
        HashingTF(
            inputCol="tokens",
            outputCol="features",
            numFeatures=num_features,
            binary=True,
        ),
        LinearRegression(
            solver="l-bfgs",
            regParam=_PRIOR_ROWS / metrics["row_count"],
            standardization=False,
            maxIter=UNLIMITED_ITERATIONS,
            tol=_TOLERANCE,
        ),
    ]
    return Pipeline(stages=stages).fit(examples)


def predict_salaries(postings: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add ``predicted_midpoint`` in the posting's own currency; null without a model."""
    if model is None:
        return postings.withColumn("predicted_midpoint", F.lit(None).cast("double"))
    predictions = model.transform(_with_tokens(postings))
    return predictions.select(
        *postings.columns, F.exp("prediction").alias("predicted_midpoint")
    )


def learn_salaries(silver: DataFrame, model_path: str) -> Predictions:
    """Fit and save a model, then return all predictions and the test median absolute error."""
    is_reported = F.expr(
        "NOT salary_is_predicted AND 0 < salary_min AND salary_min <= salary_max"
    )
    postings = silver.withColumn("split", assign_split(is_reported))
    model = fit_salary_model(postings.where(in_split(TRAIN)))
    predictions = predict_salaries(
        postings, model and save_and_reload(model, model_path)
    )
    abs_error = F.when(
        in_split(TEST), F.abs(F.col("predicted_midpoint") - salary_midpoint())
    )
    results, metrics = materialize_with_metrics(
        predictions.select(
            "job_id", "split", "predicted_midpoint", abs_error.alias("error")
        ),
        median_error=F.percentile_approx("error", 0.5),
    )
    return Predictions(results.drop("error"), metrics["median_error"])

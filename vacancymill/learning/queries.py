"""Query entry points that run the models on a warehouse or export directory.

Fitted models and cluster profiles are written to ``save_to``, or to a scratch directory by default.
Test set scores are logged.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from vacancymill.learning import aliases, clusters, forecast, roles, salary, suggestions
from vacancymill.operators.staging import new_scratch_path
from vacancymill.schemas import BRONZE, SILVER
from vacancymill.sources.rule_lists import load_aliases, load_roles
from vacancymill.sources.warehouse import read_table, repartition_small_input

logger = logging.getLogger(__name__)


def learn_role_classifier(
    spark: SparkSession, sf_dir: str, *, save_to: str | None = None
) -> DataFrame:
    """Train a classifier on the stored labels and predict each posting's role."""
    silver = repartition_small_input(read_table(spark, sf_dir, SILVER))
    predictions = roles.learn_roles(
        silver,
        load_roles(spark, sf_dir),
        save_to or new_scratch_path(spark, "role-model"),
    )
    logger.info(
        "Role classifier: accuracy %s on the test rows.", predictions.test_score
    )
    return predictions.rows


def learn_salary_model(
    spark: SparkSession, sf_dir: str, *, save_to: str | None = None
) -> DataFrame:
    """Train a model on employer-reported salaries and predict each posting's salary."""
    silver = read_table(spark, sf_dir, SILVER)
    predictions = salary.learn_salaries(
        silver, save_to or new_scratch_path(spark, "salary-model")
    )
    logger.info(
        "Salary model: median absolute error %s on the test rows.",
        predictions.test_score,
    )
    return predictions.rows


def forecast_new_postings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return forecast and actual new postings per segment for the latest two weeks."""
    return forecast.backtest(read_table(spark, sf_dir, BRONZE))


def cluster_postings(
    spark: SparkSession, sf_dir: str, *, save_to: str | None = None
) -> DataFrame:
    """Cluster postings into 16 job profiles and save each profile's size and top skills."""
    clustered = clusters.cluster_postings(read_table(spark, sf_dir, SILVER))
    clusters.summarize_clusters(clustered).write.parquet(
        save_to or new_scratch_path(spark, "profiles")
    )
    return clustered.selectExpr(
        "job_id", "array_size(skills) AS skill_count", "cluster_id"
    )


def suggest_missing_skills(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Suggest five skills that are likely missing from each posting's truncated description."""
    predictions = suggestions.evaluate_suggestions(read_table(spark, sf_dir, SILVER))
    logger.info(
        "Skill suggestions: hit rate %s on the test rows.", predictions.test_score
    )
    return predictions.rows


def learn_skill_aliases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Propose alias entries for stored spellings that appear to refer to the same tool."""
    return aliases.propose_aliases(
        read_table(spark, sf_dir, SILVER), load_aliases(spark, sf_dir)
    )

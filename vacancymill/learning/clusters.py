"""Clusters postings into job profiles by skills alone, to cross-check the fixed list of roles."""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacancymill.functions.filters import has_skills
from vacancymill.functions.skills import distinct_skills
from vacancymill.learning.common import choose_num_features
from vacancymill.operators.frames import top_n_per_key
from vacancymill.operators.kmeans import fit_centroids, with_nearest_centroid
from vacancymill.operators.staging import materialize_with_metrics

# Convergence threshold on centroid movement. For scale, one differing skill is a distance of 1.
_TOLERANCE = 1e-3


def cluster_postings(
    silver: DataFrame, num_clusters: int = 16, seed: int = 1
) -> DataFrame:
    """Return ``job_id``, distinct ``skills`` and k-means ``cluster_id`` for postings with skills.

    Training iterates over the distinct skill sets, weighted by posting count, rather than over
    individual postings.
    """
    skills = F.sort_array(distinct_skills()).alias("skills")
    postings = silver.select("job_id", skills).where(has_skills())
    skill_sets, metrics = materialize_with_metrics(postings.groupBy("skills").count())
    if not metrics["row_count"]:
        return postings.withColumn("cluster_id", F.lit(0))

    num_features = choose_num_features(skill_sets, "skills")
    hashing_tf = HashingTF(
        inputCol="skills", outputCol="features", numFeatures=num_features, binary=True
    )
    centroids = fit_centroids(
        hashing_tf.transform(skill_sets), "count", num_clusters, seed, _TOLERANCE
    )
    return with_nearest_centroid(
        hashing_tf.transform(postings), centroids, "cluster_id"
    ).drop("features")


def summarize_clusters(clustered: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each cluster's posting count and its ``top_n`` skills, most frequent first."""
    skill_counts = (
        clustered.select("cluster_id", F.explode("skills").alias("skill"))
        .groupBy("cluster_id", "skill")
        .count()
    )
    top_skills = (
        top_n_per_key(
            skill_counts, ["cluster_id"], [F.desc("count"), "skill"], top_n, "place"
        )
        .groupBy("cluster_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "skill")))["skill"].alias(
                "common_skills"
            )
        )
    )
    cluster_sizes = clustered.groupBy("cluster_id").agg(F.count("*").alias("postings"))
    return cluster_sizes.join(top_skills, "cluster_id")

"""Tests for the ML models: holdout accuracy, data leakage and edge cases."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from itertools import combinations
from statistics import mean, median

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF
from pyspark.sql import functions as F

from tests.builders import at, collect_by_job_id, create_df, posting
from tests.comparison import assert_same_rows, fetch
from tests.plans import find_plan_nodes
from vacancymill.learning import (
    aliases,
    clusters,
    forecast,
    queries,
    roles,
    salary,
    suggestions,
)
from vacancymill.learning.common import UNLIMITED_ITERATIONS, is_held_out
from vacancymill.operators.kmeans import fit_centroids, with_nearest_centroid
from vacancymill.rules import DEFAULT_ALIASES, DEFAULT_ROLES
from vacancymill.schemas import BRONZE, SILVER
from vacancymill.sources.warehouse import read_table


@pytest.fixture
def silver(spark, supplied):
    return read_table(spark, supplied, SILVER)


def collect_skill_lists(silver_df) -> dict[str, list[str]]:
    skills_by_job = {
        job_id: [skill for skill in dict.fromkeys(skills or []) if skill is not None]
        for job_id, skills in collect_by_job_id(silver_df, "skills").items()
    }
    return {job_id: skills for job_id, skills in skills_by_job.items() if skills}


def scatter(lists: list[list[str]]) -> float:
    """Return the sum of squared distances from binary skill vectors to their centroid."""
    counts = Counter(skill for skills in lists for skill in skills)
    return sum(count - count**2 / len(lists) for count in counts.values())


def test_role_classifier_beats_majority_baseline_without_label_leakage(
    silver, tmp_path
):
    result = roles.learn_roles(silver, DEFAULT_ROLES, str(tmp_path / "model"))
    labels = collect_by_job_id(silver, "role_type")
    predictions = collect_by_job_id(
        result.rows.where("split = 'test'"), "predicted_role"
    )
    accuracy = mean(role == labels[job_id] for job_id, role in predictions.items())
    baseline = max(Counter(labels[job_id] for job_id in predictions).values()) / len(
        predictions
    )
    assert result.test_score == pytest.approx(accuracy) and accuracy >= baseline + 0.4
    assert PipelineModel.load(str(tmp_path / "model")).stages

    corrupted_label = F.when(
        is_held_out() & F.isnotnull("role_type"), "devops"
    ).otherwise(F.col("role_type"))
    retrained = roles.learn_roles(
        silver.withColumn("role_type", corrupted_label),
        DEFAULT_ROLES,
        str(tmp_path / "again"),
    )
    assert_same_rows(retrained.rows, result.rows)


@pytest.mark.parametrize("label", ["devops", None])
def test_role_classifier_handles_zero_or_one_training_row(spark, tmp_path, label):
    rows = [
        posting("1", role_type=label),
        posting("5", role_type="other"),
        posting("2", role_type="Chef", title=None, description=None, category=None),
    ]
    result = roles.learn_roles(
        create_df(spark, SILVER, rows), DEFAULT_ROLES, str(tmp_path / "model")
    )
    assert collect_by_job_id(result.rows, "split", "predicted_role") == {
        "1": ("train" if label else "unlabeled", label),
        "5": ("test", label),
        "2": ("unlabeled", label),
    }


def test_salary_model_beats_country_median_baseline(silver, tmp_path):
    result = salary.learn_salaries(silver, str(tmp_path / "model"))
    pay_df = silver.selectExpr(
        "job_id", "country", "(salary_min + salary_max) / 2 AS pay"
    )
    rows = result.rows.join(pay_df, "job_id").collect()
    train, test = (
        [row for row in rows if row.split == split] for split in ("train", "test")
    )
    baseline = {
        country: median(row.pay for row in train if row.country == country)
        for country in ("us", "ca")
    }
    error = median(abs(row.predicted_midpoint - row.pay) for row in test)
    assert error <= 0.8 * median(abs(baseline[row.country] - row.pay) for row in test)
    assert result.test_score == pytest.approx(error, rel=0.1)
    assert len(rows) == silver.count()


@pytest.mark.parametrize(
    "pays", [[60_000], [60_000, 60_000, 30, 6e6, 60_000], [59_999, 60_001]]
)
def test_salary_model_handles_few_labels_and_outliers(spark, tmp_path, pays):
    rows = [
        posting(f"{i}1", salary_min=pay, salary_max=pay, salary_is_predicted=False)
        for i, pay in enumerate(pays)
    ]
    rows.append(
        posting("0", title=None, salary_min=1, salary_max=1, salary_is_predicted=False)
    )
    result = salary.learn_salaries(
        create_df(spark, SILVER, rows), str(tmp_path / "model")
    )
    predictions = collect_by_job_id(result.rows, "predicted_midpoint")
    assert predictions == pytest.approx(dict.fromkeys(predictions, 60_000), rel=1e-3)


def test_forecast_beats_trailing_four_week_mean(spark, supplied_large):
    rows = queries.forecast_new_postings(spark, supplied_large).collect()
    start = min(row.forecast_date for row in rows)
    query = f"""SELECT country, category, count(*) / 28 FROM bronze_job_postings
                    WHERE DATE '{start}' - ingested_at::DATE BETWEEN 1 AND 28 GROUP BY ALL"""
    baseline = {row[:2]: row[2] for row in fetch(supplied_large, query)}
    baseline_error = sum(abs(row.actual - baseline.get(row[:2], 0)) for row in rows)
    assert sum(abs(row.actual - row.forecast) for row in rows) <= 0.8 * baseline_error
    assert set(Counter(row[:2] for row in rows).values()) == {14}


def test_forecast_learns_weekly_seasonality_without_leakage(spark):
    history = [
        posting(f"{offset}-{i}", ingested_at=at(offset))
        for offset in range(-56, 0)
        for i in range(2 if offset % 7 else 10)
    ]

    def run_backtest(*test_rows: dict) -> list[float]:
        df = forecast.backtest(
            create_df(spark, BRONZE, [*history, *test_rows])
        ).orderBy("forecast_date")
        return [row.forecast for row in df.collect()]

    low_volume = run_backtest(posting("last", ingested_at=at(13), category="brand-new"))
    high_volume = run_backtest(
        *(posting(str(i), ingested_at=at(i % 14)) for i in range(500))
    )
    assert low_volume == pytest.approx(high_volume) == ([10] + [2] * 6) * 2


def test_clustering_reduces_inertia_and_groups_identical_sets(
    spark, supplied, silver, tmp_path
):
    skills_by_job = collect_skill_lists(silver)
    profiles_path = str(tmp_path / "profiles")
    assignments = collect_by_job_id(
        queries.cluster_postings(spark, supplied, save_to=profiles_path),
        "skill_count",
        "cluster_id",
    )
    assert {job_id: row[0] for job_id, row in assignments.items()} == {
        job_id: len(skills) for job_id, skills in skills_by_job.items()
    }

    members = defaultdict(list)
    cluster_by_skill_set = {}
    for job_id, (_, cluster) in assignments.items():
        members[cluster].append(skills_by_job[job_id])
        assert (
            cluster_by_skill_set.setdefault(frozenset(skills_by_job[job_id]), cluster)
            == cluster
        )
    assert members.keys() <= set(range(16))
    assert sum(map(scatter, members.values())) <= 0.85 * scatter(
        list(skills_by_job.values())
    )

    for profile in spark.read.parquet(profiles_path).collect():
        counts = Counter(
            skill for skills in members[profile.cluster_id] for skill in skills
        )
        assert profile.postings == len(members.pop(profile.cluster_id))
        assert counts[profile.common_skills[0]] == max(counts.values())
    assert not members


def test_fewer_skill_sets_than_clusters(spark):
    rows = [
        posting("a", skills=["x", "y"]),
        posting("b", skills=["y", None, "x"]),
        posting("c"),
    ]
    assignments = collect_by_job_id(
        clusters.cluster_postings(create_df(spark, SILVER, rows)), "cluster_id"
    )
    assert assignments == {"a": 0, "b": 0}


def create_postings_with_rare_skills(spark, count: int):
    """Create postings that each have one to five of 30 common skills and two unique skills."""
    rng = random.Random(1)
    common_skills = [f"common {i}" for i in range(30)]
    rows = [
        posting(
            job_id,
            skills=[
                *rng.sample(common_skills, rng.randint(1, 5)),
                job_id,
                f"{job_id}+",
            ],
        )
        for job_id in map(str, range(count))
    ]
    return create_df(spark, SILVER, rows)


@pytest.fixture
def small_results(spark):
    """Fail any job that collects more than 2 MB to the driver."""
    conf = spark.sparkContext._conf
    key = "spark.driver.maxResultSize"
    original_limit = conf.get(key, "1g")
    conf.set(key, "2m")
    yield
    conf.set(key, original_limit)


def test_clustering_many_skills_limits_driver_result_size(
    spark, small_results, monkeypatch
):
    postings_df = create_postings_with_rare_skills(spark, 2500)
    collected = []
    original_to_arrow = type(postings_df).toArrow

    def spy_to_arrow(df):
        collected.append(original_to_arrow(df))
        return collected[-1]

    monkeypatch.setattr(type(postings_df), "toArrow", spy_to_arrow)
    assignments = collect_by_job_id(
        clusters.cluster_postings(postings_df), "cluster_id"
    )
    assert len(assignments) == 2500 and set(assignments.values()) == set(range(16))
    assert len(collected) > 10 and sum(map(len, collected)) < 5 * 5000


def test_kmeans_matches_spark_ml(spark):
    hashing_tf = HashingTF(
        inputCol="skills", outputCol="features", numFeatures=2**12, binary=True
    )
    df = hashing_tf.transform(create_postings_with_rare_skills(spark, 600))
    train_df = df.where("int(job_id) < 500").withColumn(
        "copies", F.expr("1 + int(job_id) % 7")
    )
    model = KMeans(
        k=16,
        seed=3,
        maxIter=UNLIMITED_ITERATIONS,
        tol=1e-3,
        solver="row",
        weightCol="copies",
    ).fit(train_df)

    centroids = fit_centroids(train_df, "copies", clusters=16, seed=3, tolerance=1e-3)
    expected = [
        centroid[centroids.slots].tolist() for centroid in model.clusterCenters()
    ]
    assert centroids.values.tolist() == expected
    assigned_df = with_nearest_centroid(df, centroids, "prediction")
    assert collect_by_job_id(assigned_df, "prediction") == collect_by_job_id(
        model.transform(df), "prediction"
    )


@pytest.fixture
def small_batches(spark):
    """Reduce the Arrow batch size so that small test inputs span multiple batches."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


@pytest.mark.parametrize(
    "lists",
    [
        pytest.param([list(pair) for pair in combinations("abcdefghij", 2)], id="ties"),
        pytest.param([["a"], ["a"], ["a", "b"], ["c"]], id="few sets"),
        pytest.param(
            [[str(i) for i in range(2**n)] for n in range(15)], id="long lists"
        ),
    ],
)
def test_kmeans_matches_spark_ml_on_edge_cases(spark, small_batches, lists):
    postings = [posting(str(i), skills=skills) for i, skills in enumerate(lists)]
    hashing_tf = HashingTF(
        inputCol="skills", outputCol="features", numFeatures=2**8, binary=True
    )
    df = hashing_tf.transform(create_df(spark, SILVER, postings)).withColumn(
        "copies", F.lit(1)
    )
    model = KMeans(
        k=16, seed=1, maxIter=UNLIMITED_ITERATIONS, tol=1e-3, solver="row"
    ).fit(df)

    centroids = fit_centroids(df, "copies", clusters=16, seed=1, tolerance=1e-3)
    assigned_df = with_nearest_centroid(df, centroids, "prediction")
    assert collect_by_job_id(assigned_df, "prediction") == collect_by_job_id(
        model.transform(df), "prediction"
    )


def test_centroid_initialization_avoids_row_wise_python_udfs(spark, monkeypatch):
    fit_inputs, original_fit = [], KMeans.fit

    def spy_fit(kmeans, vectors_df):
        fit_inputs.append(vectors_df)
        return original_fit(kmeans, vectors_df)

    monkeypatch.setattr(KMeans, "fit", spy_fit)
    clusters.cluster_postings(create_postings_with_rare_skills(spark, 20))
    assert len(fit_inputs) == 1 and not find_plan_nodes(
        fit_inputs[0], "BatchEvalPython"
    )


@pytest.mark.parametrize(
    ("folder", "least_hit_rate"), [("supplied", 0.5), ("awkward", 0)]
)
def test_suggestions_are_valid_and_meet_min_hit_rate(
    spark, request, folder, least_hit_rate
):
    silver_df = read_table(spark, request.getfixturevalue(folder), SILVER)
    skills_by_job = collect_skill_lists(silver_df)
    held_out = {
        job_id: skills.pop()
        for job_id, skills in skills_by_job.items()
        if len(skills) > 1 and job_id.endswith(("0", "5"))
    }
    vocab = {
        skill
        for job_id in skills_by_job.keys() - held_out
        for skill in skills_by_job[job_id]
    }

    result = suggestions.evaluate_suggestions(silver_df)
    suggested = collect_by_job_id(result.rows, "split", "suggestions")
    assert suggested.keys() == skills_by_job.keys()
    for job_id, (split, names) in suggested.items():
        assert split == ("test" if job_id in held_out else "train")
        assert len(set(names)) == len(names) == 5 and set(names) <= vocab - set(
            skills_by_job[job_id]
        )
    hit_rate = mean(skill in suggested[job_id][1] for job_id, skill in held_out.items())
    assert result.test_score == pytest.approx(hit_rate) and hit_rate >= least_hit_rate


def test_held_out_skill_does_not_leak_into_training(spark):
    rows = [posting("1", skills=["a", "c", "b"]), posting("5", skills=["a", "secret"])]
    suggestions_df = suggestions.evaluate_suggestions(
        create_df(spark, SILVER, rows)
    ).rows
    assert collect_by_job_id(suggestions_df, "suggestions") == {
        "1": [],
        "5": ["c", "b"],
    }


def test_alias_proposals_merge_spellings_but_not_different_tools(spark):
    common = ["Delta Lake", "Beam", "C", "NET"]
    rare = [
        "delta lake",
        "Delta-Lake",
        "Apache Beam",
        "C++",
        "C#",
        ".NET",
        "Postgres",
        "Postgre SQL",
    ]
    rows = [
        posting("a", skills=common * 3),
        posting("b", skills=[*rare, "Postgre SQL", None, " "]),
    ]
    assert_same_rows(
        aliases.propose_aliases(create_df(spark, SILVER, rows), DEFAULT_ALIASES),
        [
            ("delta lake", "Delta Lake", "case", 1, 3),
            ("delta-lake", "Delta Lake", "punctuation", 1, 3),
            ("apache beam", "Beam", "affix", 1, 3),
            ("postgre sql", "PostgreSQL", "punctuation", 2, 1),
        ],
    )


def test_alias_proposals_recover_held_out_aliases(spark, supplied_large):
    held_out = {
        "apache kafka",
        "apache hive",
        "powerbi",
        "power-bi",
        "nodejs",
        "scikit learn",
    }
    known = {
        spelling: name
        for spelling, name in DEFAULT_ALIASES.items()
        if spelling not in held_out
    }
    proposals = aliases.propose_aliases(
        read_table(spark, supplied_large, SILVER), known
    ).collect()
    alias_map = {row.spelling: row.canonical for row in proposals}
    assert len(alias_map) == len(proposals) and not alias_map.keys() & known.keys()
    assert {
        spelling: DEFAULT_ALIASES[spelling] for spelling in held_out
    }.items() <= alias_map.items()


def test_predictions_on_edge_case_tables_are_complete_and_finite(spark, awkward):
    posting_count = read_table(spark, awkward, SILVER).count()
    predicted_roles = collect_by_job_id(
        queries.learn_role_classifier(spark, awkward), "predicted_role"
    )
    predicted_salaries = collect_by_job_id(
        queries.learn_salary_model(spark, awkward), "predicted_midpoint"
    )
    assert len(predicted_roles) == len(predicted_salaries) == posting_count
    assert set(predicted_roles.values()) <= {role.label for role in DEFAULT_ROLES}
    assert all(0 < value < math.inf for value in predicted_salaries.values())
    assert all(
        0 <= row.forecast < math.inf
        for row in queries.forecast_new_postings(spark, awkward).collect()
    )

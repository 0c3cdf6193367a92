"""Tests for very long skill lists, which can occur because model output is not validated."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F

from tests.builders import collect_by_job_id, create_df, posting
from tests.comparison import assert_same_rows
from tests.plans import find_plan_nodes
from vacancymill.learning.suggestions import suggest_skills
from vacancymill.reports.skill_network import count_co_occurrences, cluster_skills
from vacancymill.schemas import SILVER

RARE_SKILLS = [f"rare {i:05d}" for i in range(20_000)]


def create_silver_df(spark, skill_lists):
    return create_df(
        spark,
        SILVER,
        [posting(str(i), skills=skills) for i, skills in enumerate(skill_lists)],
    )


def test_co_occurrences_repartition_long_lists_and_count_all_pairs(spark):
    skill_lists = [
        RARE_SKILLS[:600],
        RARE_SKILLS[:600],
        RARE_SKILLS[300:610],
        RARE_SKILLS[:3],
    ]
    pairs_df = count_co_occurrences(create_silver_df(spark, skill_lists))
    assert any(
        "RoundRobin" in node.simpleString(9)
        for node in find_plan_nodes(pairs_df, "Exchange")
    )
    columns = pairs_df.toArrow().to_pydict()
    counts = dict(
        zip(
            zip(columns["a"], columns["b"], strict=True), columns["weight"], strict=True
        )
    )
    assert counts == Counter(
        pair for skills in skill_lists for pair in combinations(skills, 2)
    )


def test_skill_clustering_does_not_pair_rare_skills_in_long_lists(spark):
    families_df = cluster_skills(
        create_silver_df(spark, [["A", "z", *RARE_SKILLS], ["A", "z"], ["B"]])
    )
    assert families_df.count() == len(RARE_SKILLS) + 3
    assert_same_rows(
        families_df.where("family_size > 1"), [("A", 2, "A", 2), ("z", 2, "A", 2)]
    )


def test_suggestions_use_lower_ranked_candidates_when_top_ones_are_already_listed(
    spark,
):
    skill_lists = [
        ["A", *RARE_SKILLS],
        *(["A", skill] for skill in RARE_SKILLS[:40] * 2),
        ["A", "last"],
        ["common"],
    ]
    postings_df = create_silver_df(spark, skill_lists).select(
        "job_id", F.col("skills").alias("visible")
    )
    suggested = collect_by_job_id(
        suggest_skills(postings_df, postings_df), "suggestions"
    )
    assert suggested["0"] == ["last", "common"]
    assert suggested[str(len(skill_lists) - 1)] == ["A", *RARE_SKILLS[:4]]

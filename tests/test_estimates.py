"""Tests that approximate reports stay within their error bounds relative to exact results."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest

from tests.comparison import fetch
from vacancymill.reports import queries
from vacancymill.sql_text import load_sql

POSTING_SKILLS_SQL = (
    f"({load_sql('held_skills')}) JOIN silver_job_postings USING (job_id)"
)


@pytest.fixture(params=["supplied_large", "awkward"])
def folder(request):
    return request.getfixturevalue(request.param)


def index_by_key(rows) -> dict:
    return {tuple(row[:2]): row[2:] for row in rows}


def test_salary_quantile_rank_error_is_within_one_percent(spark, folder):
    sql = f"""SELECT country, skill, list((salary_min + salary_max) / 2) FROM {POSTING_SKILLS_SQL}
                    WHERE salary_min + salary_max IS NOT NULL GROUP BY ALL"""
    exact = index_by_key(fetch(folder, sql))
    estimated = index_by_key(queries.approx_salary_quantiles(spark, folder).collect())
    assert estimated.keys() == exact.keys()
    for key, (count, *quantiles) in estimated.items():
        values = sorted(exact[key][0])
        assert count == len(values)
        for probability, value in zip((0.1, 0.5, 0.9), quantiles, strict=True):
            min_rank = max(math.floor((probability - 0.01) * count), 1)
            assert (
                value in values[min_rank - 1 : math.ceil((probability + 0.01) * count)]
            )


def test_employers_per_skill_are_within_five_percent(spark, folder):
    exact = index_by_key(
        fetch(
            folder,
            f"SELECT country, skill, count(*), count(DISTINCT company) FROM {POSTING_SKILLS_SQL} GROUP BY ALL",
        )
    )
    estimated = index_by_key(
        queries.approx_employers_per_skill(spark, folder).collect()
    )
    assert estimated == {
        key: (postings, pytest.approx(employers, rel=0.05))
        for key, (postings, employers) in exact.items()
    }


def test_active_postings_are_within_five_percent(spark, folder):
    sql = f"""
        WITH seen AS (SELECT *, ingested_at::DATE AS day FROM ({load_sql("deliveries")}))
        SELECT country, today, count(*) FILTER (day = today),
               count(DISTINCT job_id) FILTER (day > today - 7), count(DISTINCT job_id)
        FROM (SELECT DISTINCT country, day AS today FROM seen) JOIN seen USING (country)
        WHERE day BETWEEN today - 27 AND today GROUP BY ALL"""
    assert index_by_key(queries.approx_active_postings(spark, folder).collect()) == {
        key: (deliveries, *(pytest.approx(count, rel=0.05) for count in active_counts))
        for key, (deliveries, *active_counts) in index_by_key(
            fetch(folder, sql)
        ).items()
    }


def test_frequent_skills_include_common_and_exclude_rare_skills(spark, folder):
    sql = """
        SELECT country, skill, count(*), sum(count(*)) OVER (PARTITION BY country)
        FROM (SELECT country, unnest(skills) AS skill FROM silver_job_postings)
        WHERE skill IS NOT NULL GROUP BY country, skill"""
    exact = index_by_key(fetch(folder, sql))
    estimated = index_by_key(queries.approx_frequent_skills(spark, folder).collect())
    assert {
        key for key, (count, total) in exact.items() if count >= total / 100
    } <= estimated.keys()
    for key, (mentions, total_mentions) in estimated.items():
        count, total = exact[key]
        assert (
            total_mentions == total
            and count >= total / 200
            and abs(mentions - count) <= total / 500
        )


def test_similar_employers_are_near_optimal_with_exact_jaccard_scores(spark, folder):
    sql = f"SELECT company, list(DISTINCT skill) FROM {POSTING_SKILLS_SQL} WHERE company NOTNULL GROUP BY ALL"
    profiles = {
        name: set(skills) for name, skills in fetch(folder, sql) if len(skills) >= 10
    }

    def jaccard(a: str, b: str) -> float:
        return len(profiles[a] & profiles[b]) / len(profiles[a] | profiles[b])

    neighbors = defaultdict(list)
    for row in (
        queries.approx_similar_employers(spark, folder)
        .orderBy("neighbor_rank")
        .collect()
    ):
        neighbors[row.company].append((-row.similarity, row.neighbor))
        assert row.neighbor_rank == len(neighbors[row.company]) <= 5
        assert row.neighbor != row.company and row.similarity == jaccard(
            row.company, row.neighbor
        )

    optimal_score = sum(
        sum(sorted(jaccard(a, b) for b in profiles if b != a)[-5:]) for a in profiles
    )
    assert all(ranking == sorted(ranking) for ranking in neighbors.values())
    assert (
        -sum(score for ranking in neighbors.values() for score, _ in ranking)
        >= 0.98 * optimal_score
        > 0
    )


def test_centrality_matches_exact_pagerank(spark, folder):
    sql = f"""
        WITH held AS ({load_sql("held_skills")})
        SELECT a.skill, b.skill, count(*) FROM held AS a JOIN held AS b USING (job_id)
        WHERE a.skill != b.skill GROUP BY ALL"""
    edges = fetch(folder, sql)
    skill_index = {
        skill: index for index, skill in enumerate(sorted({edge[0] for edge in edges}))
    }
    num_nodes = len(skill_index)
    weights = np.zeros((num_nodes, num_nodes))
    for src, dst, weight in edges:
        weights[skill_index[src], skill_index[dst]] = weight
    exact = np.linalg.solve(
        np.eye(num_nodes) - 0.85 * weights / weights.sum(0),
        np.full(num_nodes, 0.15 / num_nodes),
    )

    rows = sorted(queries.skill_centrality(spark, folder).collect())
    assert [row[:3] for row in rows] == list(
        zip(skill_index, (weights > 0).sum(0), weights.sum(0), strict=True)
    )
    assert [row.score for row in rows] == pytest.approx(exact, rel=1e-7)

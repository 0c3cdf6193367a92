"""Suggests skills that are likely missing from a truncated description.

Skill lists preserve text order, so the model uses transition frequencies between adjacent skills.
Each candidate is scored by its best visible predecessor, with later skills weighted more heavily.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacancymill.functions.filters import has_skills
from vacancymill.functions.skills import distinct_skills
from vacancymill.learning.common import TEST, TRAIN, Predictions, in_split, is_held_out
from vacancymill.operators.frames import join_null_safe, top_n_per_key
from vacancymill.operators.ordered import OrderedGroups, row_number
from vacancymill.operators.staging import materialize, materialize_with_metrics

# A predecessor's weight decays by this factor for each position before the last visible skill.
_DECAY_FACTOR = 0.7

# Smoothing term added to each skill's count, to avoid overconfident estimates for rare skills.
_PRIOR_COUNT = 3

# Number of successors per page. Most postings need only a skill's first page.
_PAGE_SIZE = 16


def _build_successor_pages(train: DataFrame) -> DataFrame:
    """Rank each skill's successors, most likely first, and collect ``followers`` per ``page``.

    The null skill has every skill as a successor, most frequent first, at a higher cost than any
    observed transition. It is the fallback for postings whose own skills yield too few candidates.
    """
    transitions = materialize(
        train.selectExpr(
            "inline(arrays_zip(visible, slice(visible, 2, size(visible))))"
        )
        .toDF("skill", "follower")
        .groupBy("skill", "follower")
        .count()
    )
    skill_counts = transitions.groupBy("skill").agg(F.sum("count").alias("seen"))
    costs = (
        transitions.where("follower IS NOT NULL")
        .join(skill_counts, "skill")
        .selectExpr("skill", "follower", f"-count / (seen + {_PRIOR_COUNT}) AS cost")
        .union(skill_counts.selectExpr("NULL", "skill", "1 / seen"))
    )
    ranked = OrderedGroups.of(costs, ["skill"], ["cost", "follower"])
    return materialize(
        ranked.with_measures(place=row_number())
        .rows.groupBy("skill", F.expr(f"(place - 1) DIV {_PAGE_SIZE} AS page"))
        .agg(F.collect_list(F.struct("follower", "cost")).alias("followers"))
    )


def suggest_skills(postings: DataFrame, train: DataFrame, top_n: int = 5) -> DataFrame:
    """Fit on ``train`` and return ``top_n`` ``suggestions`` per ``job_id`` from ``visible`` skills.

    A posting with k skills can exclude at most k successors, so only the first k + ``top_n`` of
    each skill are needed. Exploded rows do not carry the skill array, so a long array costs about
    as much as the same skills spread across many postings.
    """
    pages = _build_successor_pages(train)
    lookups = postings.selectExpr(
        "job_id",
        "size(visible) AS size",
        "posexplode(array_append(visible, string(NULL))) AS (index, skill)",
    ).selectExpr(
        "job_id",
        "skill",
        f"pow({_DECAY_FACTOR}D, size - 1 - index) AS fade",
        f"(size + {top_n - 1}) DIV {_PAGE_SIZE} AS last_page",
    )
    first_pages = join_null_safe(lookups, pages.where("page = 0"), ["skill"], "left")
    extra_pages = join_null_safe(
        lookups.where("last_page > 0"), pages.where("page > 0"), ["skill"]
    )
    # Emit each visible skill as a candidate with a null cost, which marks it for exclusion.
    exclusion_marker = "struct(skill AS follower, double(NULL) AS cost)"
    candidates_expr = f"array_append(nvl(followers, array()), {exclusion_marker})"
    candidates = (
        first_pages.union(extra_pages.where("page <= last_page"))
        .repartition("job_id")
        .selectExpr("job_id", "fade", f"inline({candidates_expr})")
        .groupBy("job_id", "follower")
        .agg(F.expr("if(count(cost) = count(*), min(cost * fade), NULL) AS cost"))
    )
    order_by = [F.asc_nulls_last("cost"), "follower"]
    top_candidates = top_n_per_key(candidates, ["job_id"], order_by, top_n, "place")
    suggestions_expr = "sort_array(collect_list(if(cost IS NULL, NULL, struct(place, follower)))).follower"
    return top_candidates.groupBy("job_id").agg(
        F.expr(f"{suggestions_expr} AS suggestions")
    )


def evaluate_suggestions(silver: DataFrame, top_n: int = 5) -> Predictions:
    """Generate suggestions for all postings with skills, masking each test posting's last skill.

    The score is the hit rate: the fraction of masked skills that appear in the suggestions.
    """
    is_test = is_held_out() & (F.array_size("skills") > 1)
    postings = (
        silver.select("job_id", distinct_skills().alias("skills"))
        .where(has_skills())
        .select(
            "job_id",
            F.when(is_test, TEST).otherwise(TRAIN).alias("split"),
            F.slice("skills", 1, F.array_size("skills") - is_test.cast("int")).alias(
                "visible"
            ),
            F.when(is_test, F.element_at("skills", -1)).alias("hidden"),
        )
    )
    suggestions = suggest_skills(postings, postings.where(in_split(TRAIN)), top_n)
    results, metrics = materialize_with_metrics(
        postings.drop("visible").join(suggestions, "job_id"),
        hit_rate=F.expr("avg(int(array_contains(suggestions, hidden)))"),
    )
    return Predictions(results.drop("hidden"), metrics["hit_rate"])

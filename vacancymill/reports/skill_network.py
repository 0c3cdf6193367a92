"""Skill co-occurrence reports: pairs, centrality, clusters and frequent itemsets."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacancymill.functions.measures import percent
from vacancymill.functions.skills import distinct_skills
from vacancymill.operators.frames import create_empty_df
from vacancymill.operators.graph import connected_components, pagerank
from vacancymill.operators.staging import materialize, materialize_with_metrics

# To avoid skew, longer lists are split into blocks of this size and block pairs are repartitioned.
_SKILL_BLOCK_SIZE = 256


def count_postings_per_skill(
    silver: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    exploded = silver.select(*group_cols, F.explode(distinct_skills()).alias("skill"))
    return exploded.groupBy(*group_cols, "skill").agg(F.count("*").alias("postings"))


def count_co_occurrences(
    silver: DataFrame, group_cols: Sequence[str] = (), among: DataFrame | None = None
) -> DataFrame:
    """Count the postings that contain each skill pair ``a < b``, as ``weight``.

    Pairs are generated from each posting's skill list, without a self-join of postings. Identical
    lists are aggregated first, so a heavily duplicated posting is exploded only once. If only some
    skills are needed, pass them as ``among`` to prune the rest from long lists before pairing.
    """
    skills = F.sort_array(distinct_skills()).alias("skills")
    skill_lists, metrics = materialize_with_metrics(
        silver.groupBy(*group_cols, skills).count(), longest=F.max(F.size("skills"))
    )
    select_exprs = (
        *group_cols,
        "count",
        "skills AS lower",
        "skills AS upper",
        "true AS is_same",
    )
    block_pairs = skill_lists.where(f"size(skills) <= {_SKILL_BLOCK_SIZE}").selectExpr(
        *select_exprs
    )
    if (metrics["longest"] or 0) > _SKILL_BLOCK_SIZE:
        block_pairs = block_pairs.union(
            _build_block_pairs(
                skill_lists.where(f"size(skills) > {_SKILL_BLOCK_SIZE}"),
                group_cols,
                among,
            )
        )
    return (
        block_pairs.selectExpr("*", "posexplode(upper) AS (index, b)")
        .selectExpr(
            *group_cols,
            "count",
            "b",
            "explode(if(is_same, slice(lower, 1, index), lower)) a",
        )
        .groupBy(*group_cols, "a", "b")
        .agg(F.sum("count").alias("weight"))
    )


def _build_block_pairs(
    skill_lists: DataFrame, group_cols: Sequence[str], among: DataFrame | None
) -> DataFrame:
    """Split each long, sorted skill list into blocks, pair them and repartition the pairs."""
    key_cols = [*group_cols, "count", "list"]
    keyed_skills = skill_lists.selectExpr(
        *group_cols, "count", "md5(to_json(skills)) AS list", "skills"
    )
    keyed_skills = keyed_skills.selectExpr(
        *key_cols, "posexplode(skills) AS (index, skill)"
    )
    if among is not None:
        keyed_skills = keyed_skills.join(among, "skill", "left_semi")
    blocks = keyed_skills.groupBy(
        *key_cols, F.expr(f"index DIV {_SKILL_BLOCK_SIZE} AS block")
    )
    blocks = blocks.agg(F.sort_array(F.collect_list("skill")).alias("skills"))
    block_pairs = blocks.toDF(*key_cols, "i", "lower").join(
        blocks.toDF(*key_cols, "j", "upper"), key_cols
    )
    num_partitions = int(
        skill_lists.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        block_pairs.where("i <= j")
        .selectExpr(*key_cols[:-1], "lower", "upper", "i = j")
        .repartition(num_partitions)
    )


def _join_skill_counts(
    pairs: DataFrame, skill_counts: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    for side in ("a", "b"):
        side_counts = skill_counts.withColumnsRenamed(
            {"skill": side, "postings": f"postings_{side}"}
        )
        pairs = pairs.join(side_counts, [*group_cols, side])
    return pairs


def skill_pairs(silver: DataFrame) -> DataFrame:
    """Return the co-occurring skill pairs in each country, with their lift."""
    group_cols = ["country"]
    skill_counts = materialize(count_postings_per_skill(silver, group_cols))
    return (
        _join_skill_counts(
            count_co_occurrences(silver, group_cols), skill_counts, group_cols
        )
        .join(silver.groupBy(group_cols).count(), group_cols)
        .selectExpr(
            "country",
            "a AS skill_a",
            "b AS skill_b",
            "weight AS pair_postings",
            "postings_a",
            "postings_b",
            "double(weight) * count / (double(postings_a) * postings_b) AS lift",
        )
    )


def compute_skill_centrality(silver: DataFrame) -> DataFrame:
    """Compute PageRank on the skill co-occurrence graph, weighting edges by shared postings."""
    return pagerank(count_co_occurrences(silver)).withColumnRenamed("node", "skill")


def cluster_skills(
    silver: DataFrame, min_shared: int = 2, min_jaccard: float = 0.1
) -> DataFrame:
    """Cluster skills into families, each named after its alphabetically first skill.

    Two skills are connected if they co-occur in at least ``min_shared`` postings and their Jaccard
    similarity is at least ``min_jaccard``. Each connected component is a family.
    """
    skill_counts = materialize(count_postings_per_skill(silver))
    candidate_skills = skill_counts.where(F.col("postings") >= min_shared)
    pairs = count_co_occurrences(silver, among=candidate_skills).where(
        F.col("weight") >= min_shared
    )
    jaccard = F.expr("weight / (postings_a + postings_b - weight)")
    edges = _join_skill_counts(pairs, skill_counts).where(jaccard >= min_jaccard)

    components = connected_components(edges).selectExpr(
        "node AS skill", "component AS family"
    )
    components_with_size = components.join(
        materialize(components.groupBy("family").count()), "family"
    )
    return skill_counts.join(components_with_size, "skill", "left").selectExpr(
        "skill",
        "postings",
        "coalesce(family, skill) AS family",
        "coalesce(count, 1) AS family_size",
    )


def find_frequent_skill_sets(
    silver: DataFrame, support_denominator: int = 200, min_postings: int = 3
) -> DataFrame:
    """Find frequent itemsets of two or more skills using FP-growth.

    An itemset must appear in at least ``1 / support_denominator`` of all postings and in at least
    ``min_postings`` postings.
    """
    baskets = silver.select(distinct_skills().alias("items"))
    has_multiple_items = F.array_size("items") >= 2
    total_count, eligible_count = baskets.agg(
        F.count("*"), F.count_if(has_multiple_items)
    ).first()
    min_support_count = max(min_postings, math.ceil(total_count / support_denominator))

    if eligible_count < min_support_count:
        itemsets = create_empty_df(
            silver.sparkSession, "items array<string>, freq bigint"
        )
    else:
        # FP-growth uses ceil(minSupport * rows), so subtract 0.5 to absorb floating-point error.
        fp_growth = FPGrowth(minSupport=(min_support_count - 0.5) / eligible_count)
        itemsets = fp_growth.fit(baskets.where(has_multiple_items)).freqItemsets
    return itemsets.where(has_multiple_items).select(
        F.sort_array("items").alias("skills"),
        F.array_size("items").alias("set_size"),
        F.col("freq").alias("postings"),
        percent("freq", F.lit(total_count)).alias("pct_of_postings"),
    )

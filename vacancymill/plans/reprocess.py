"""Recompute existing silver rows from bronze after a rule change, without calling the model."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacancymill.functions.keywords import tag_skills
from vacancymill.functions.text import posting_text
from vacancymill.operators.staging import materialize_with_metrics
from vacancymill.plans.backfills import recleaned_skills
from vacancymill.plans.enrichment import SOURCE_KEYWORDS
from vacancymill.plans.silver import with_typed_fields
from vacancymill.rules import Rules
from vacancymill.schemas import BRONZE, SILVER
from vacancymill.sources.sinks import update_by_key
from vacancymill.sources.warehouse import Warehouse, repartition_small_input

_DERIVED_COLUMNS = SILVER.without(
    "job_id", "skills_source", "role_type", "transformed_at"
).columns


@dataclass(frozen=True)
class ReprocessReport:
    """The ``outcome`` of each stored ``job_id``: ``changed``, ``same`` or ``orphan``."""

    outcomes: DataFrame
    changed: int
    same: int
    orphan: int


def reprocess(warehouse: Warehouse, rules: Rules) -> ReprocessReport:
    """Recompute silver rows from bronze using ``rules`` and update those that changed.

    Keyword skills are retagged, and other skill lists are cleaned against the bronze text.
    ``role_type`` and ``skills_source`` are preserved. Rows with no match in bronze are unchanged,
    and no rows are inserted. Silver is compared by row hash, so only the bronze text is shuffled.
    """
    silver = warehouse.existing(SILVER)
    row_hash = F.sha2(F.to_json(F.struct(*_DERIVED_COLUMNS)), 256)
    existing_rows = silver.read().select(
        "job_id",
        "skills",
        "skills_source",
        silver.day.alias("day"),
        row_hash.alias("stored"),
    )
    bronze_rows = repartition_small_input(
        warehouse.existing(BRONZE).read(), "job_id"
    ).selectExpr("*", "true in_bronze")
    has_keyword_skills = F.col("skills_source") == SOURCE_KEYWORDS
    skills = F.when(has_keyword_skills, tag_skills(posting_text(), rules.terms))
    recomputed_rows = with_typed_fields(
        existing_rows.join(bronze_rows, "job_id", "left")
    ).withColumn("skills", skills.otherwise(recleaned_skills(rules.aliases)))
    outcome = F.when(F.isnull("in_bronze"), "orphan").when(
        row_hash == F.col("stored"), "same"
    )
    is_changed = F.col("outcome") == "changed"
    comparison, metrics = materialize_with_metrics(
        recomputed_rows.withColumn("outcome", outcome.otherwise("changed")).select(
            "job_id",
            "day",
            "outcome",
            F.when(is_changed, F.struct(*_DERIVED_COLUMNS)).alias("new"),
        ),
        days=F.collect_set(F.when(is_changed, F.col("day"))),
        **{
            name: F.count_if(F.col("outcome") == name)
            for name in ("changed", "same", "orphan")
        },
    )
    update_by_key(
        silver, comparison.where(is_changed).select("job_id", "new.*"), metrics["days"]
    )
    outcomes = comparison.select("job_id", "outcome")
    return ReprocessReport(
        outcomes, metrics["changed"], metrics["same"], metrics["orphan"]
    )

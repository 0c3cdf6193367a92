"""Enrich postings with model-derived skills and roles, falling back to keyword-matched skills."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacancymill.functions.base import date_literal, alias_columns
from vacancymill.functions.keywords import tag_skills
from vacancymill.functions.replies import normalize_role_reply, parse_skill_reply
from vacancymill.functions.skills import clean_skills
from vacancymill.functions.text import posting_text
from vacancymill.operators.inference import Inquiry, inquire
from vacancymill.operators.staging import materialize
from vacancymill.rules import OTHER_ROLE, Role, Rules, Term
from vacancymill.sources.model import EXHAUSTED, OK
from vacancymill.sources.replay import AnyModel
from vacancymill.sources.warehouse import Warehouse

SKILLS_TASK = "skills"
ROLE_TASK = "role"

UNPARSEABLE = "unparseable"

FAILURE_CAUSES = (
    "quota",
    UNPARSEABLE,
    "no_answer",
    "timeout",
    "null_reply",
    "http_error",
)

SOURCE_MODEL = "llm"
SOURCE_KEYWORDS = "regex"

_INSTRUCTIONS = {
    SKILLS_TASK: (
        "List the tools, languages and technologies that the advert below names. Leave out "
        "whatever it only implies, and give each its everyday short name. Answer with a JSON "
        "array of strings and nothing else; the array may be empty."
    ),
    ROLE_TASK: (
        "Decide which one of these labels describes the advert below best: {labels}. "
        f"Choose {OTHER_ROLE} when none of the rest fits. Answer with the bare label."
    ),
}


def build_prompt(task: str, roles: Sequence[Role]) -> Column:
    """Build a prompt from the task instruction and the posting's full title and description."""
    instruction = _INSTRUCTIONS[task].format(
        labels=", ".join(role.label for role in roles)
    )
    empty = F.lit("")
    return F.concat(
        F.lit(f"{instruction}\n\n<advert>\n"),
        F.coalesce("title", empty),
        F.lit("\n"),
        F.coalesce("description", empty),
        F.lit("\n</advert>"),
    )


def tag_with_keywords(postings: DataFrame, terms: Sequence[Term]) -> DataFrame:
    """Add keyword-matched ``skills``, their ``skills_source`` and a null ``role_type``."""
    return postings.withColumns(
        {
            "skills": tag_skills(posting_text(), terms),
            "skills_source": F.lit(SOURCE_KEYWORDS),
            "role_type": F.lit(None).cast("string"),
        }
    )


def parse_model_responses(
    outcomes: DataFrame, tasks: Sequence[str], roles: Sequence[Role]
) -> DataFrame:
    """Parse model responses into one narrow row per ``job_id``, with three columns per task.

    ``model_<task>`` is the parsed response, which is null unless ``<task>_status`` is ok.
    ``<task>_call`` holds the ``attempts`` and the last ``http_status``.
    """
    outcome = F.struct("status", "reply", "attempts", "http_status")
    if len(tasks) > 1:
        outcome_by_task = {
            task: F.first(F.when(F.col("task") == task, outcome), True)
            for task in tasks
        }
        responses = outcomes.groupBy("job_id").agg(*alias_columns(outcome_by_task))
    else:
        responses = outcomes.select("job_id", outcome.alias(tasks[0]))
    for task in tasks:
        reply = F.col(f"{task}.reply")
        parsed = (
            parse_skill_reply(reply)
            if task == SKILLS_TASK
            else normalize_role_reply(reply, roles)
        )
        is_unparseable = f"{task}.status = '{OK}' AND model_{task} IS NULL"
        responses = responses.withColumn(f"model_{task}", parsed).selectExpr(
            f"* EXCEPT ({task})",
            f"if({is_unparseable}, '{UNPARSEABLE}', {task}.status) AS {task}_status",
            f"struct({task}.attempts, {task}.http_status) AS {task}_call",
        )
    return responses


def failed_requests(runs: DataFrame) -> DataFrame:
    """Build ``model_failures`` rows from the output of :meth:`Enricher.daily_runs`."""
    source_sql = f"if(state = 'asked' AND skills_status = '{OK}', '{SOURCE_MODEL}', '{SOURCE_KEYWORDS}')"
    requests = runs.where("state != 'skipped'").selectExpr(
        "job_id",
        "run_date AS ingest_date",
        f"{source_sql} AS skills_source",
        f"""stack(2, '{SKILLS_TASK}', skills_status, skills_call,
                     '{ROLE_TASK}', if(skills_status = '{EXHAUSTED}', NULL, role_status), role_call)
            AS (task, status, call)""",
    )
    return requests.where(f"status != '{OK}'").selectExpr(
        "*",
        "call.http_status",
        "nvl(call.attempts, 0) AS attempts",
        f"""CASE WHEN status = '{EXHAUSTED}' THEN 'quota'
                 WHEN status = '{UNPARSEABLE}' THEN status
                 WHEN call.attempts = 0 OR call.http_status = 429 THEN 'no_answer'
                 WHEN call.http_status IS NULL THEN 'timeout'
                 WHEN call.http_status = 200 THEN 'null_reply'
                 ELSE 'http_error' END AS cause""",
    )


@dataclass(frozen=True)
class Enricher:
    """Enriches postings using ``model`` and caches its responses in ``warehouse``.

    Input must have one row per ``job_id`` and should be cheap to compute, as it is read more than
    once. Responses are processed as narrow rows, then joined to the posting text only once.
    """

    model: AnyModel
    warehouse: Warehouse
    rules: Rules
    now: datetime

    def inquire(
        self, postings: DataFrame, tasks: Sequence[str], order_by: str
    ) -> Inquiry:
        """Create an :class:`Inquiry` with one prompt per posting and task, oldest posting first."""
        prompt_array = F.array(
            *(build_prompt(task, self.rules.roles) for task in tasks)
        )
        prompts = postings.select(
            "job_id", order_by, F.posexplode(prompt_array).alias("step", "prompt")
        )
        prompts = prompts.select(
            "job_id",
            F.get(F.lit(list(tasks)), "step").alias("task"),
            "prompt",
            F.struct(order_by, "job_id", "step").alias("turn"),
        )
        return inquire(
            prompts, self.model, self.warehouse, self.now, self._is_reusable()
        )

    def ask(
        self, postings: DataFrame, tasks: Sequence[str], order_by: str
    ) -> DataFrame:
        """Add the :func:`parse_model_responses` columns, cleaning skills against the posting text.

        Postings left unprocessed when the quota runs out are marked as exhausted.
        """
        with_responses = self._answered(postings, postings, tasks, order_by)
        return self.grounded(with_responses) if SKILLS_TASK in tasks else with_responses

    def grounded(self, postings: DataFrame) -> DataFrame:
        """Filter ``model_skills`` to those supported by the posting text."""
        cleaned_skills = clean_skills(
            "model_skills", posting_text(), self.rules.aliases
        )
        return postings.withColumn(
            "model_skills", F.when(F.isnotnull("model_skills"), cleaned_skills)
        )

    def enrich(self, postings: DataFrame) -> DataFrame:
        """Add ``skills``, ``skills_source`` and ``role_type`` to each bronze row independently.

        A posting whose skills call fails gets keyword skills but keeps its role. One that runs
        out of quota on either call gets keyword skills and no role, which a backfill adds later.
        """
        with_responses = self.ask(postings, [SKILLS_TASK, ROLE_TASK], "ingested_at")
        return self._with_fallback(with_responses, use_model=~_is_quota_exhausted())

    def daily_runs(self, postings: DataFrame) -> DataFrame:
        """Return model responses for bronze rows, with a quota cutoff for each ingest date.

        The cutoff is the date's first posting with an exhausted quota. Adds ``run_date`` and
        ``state``: ``asked`` before the cutoff, ``stopped`` at it and ``skipped`` after it. The
        cutoff is computed by aggregation to avoid sorting a whole day in a single task.
        """
        posting_order = postings.selectExpr(
            "job_id",
            "to_date(ingested_at) AS run_date",
            "struct(ingested_at, job_id) AS turn",
        )
        responses = materialize(
            self._answered(
                posting_order, postings, [SKILLS_TASK, ROLE_TASK], "ingested_at"
            )
        )
        cutoffs = (
            responses.where(_is_quota_exhausted())
            .groupBy("run_date")
            .agg(F.min("turn").alias("stop"))
        )
        state = F.expr(
            "CASE WHEN turn = stop THEN 'stopped' WHEN turn > stop THEN 'skipped' ELSE 'asked' END"
        )
        # Safe to broadcast: there is at most one cutoff per date.
        with_cutoffs = responses.join(F.broadcast(cutoffs), "run_date", "left")
        return with_cutoffs.withColumn("state", state).drop("turn", "stop")

    def enrich_from(self, postings: DataFrame, runs: DataFrame) -> DataFrame:
        """Like :meth:`enrich`, but fall back to keywords at and after each cutoff in ``runs``."""
        with_responses = self.grounded(postings.join(runs, "job_id", "left"))
        return self._with_fallback(with_responses, use_model=F.col("state") == "asked")

    def _answered(
        self, df: DataFrame, postings: DataFrame, tasks: Sequence[str], order_by: str
    ) -> DataFrame:
        outcomes = self.inquire(postings, tasks, order_by).outcomes()
        with_responses = df.join(
            parse_model_responses(outcomes, tasks, self.rules.roles), "job_id", "left"
        )
        return with_responses.fillna({f"{task}_status": EXHAUSTED for task in tasks})

    def _is_reusable(self) -> Column:
        """Return the cache reuse predicate: unparseable skills responses expire the next day."""
        is_from_today = F.to_date("asked_at") == date_literal(self.now.date())
        return (
            is_from_today
            | (F.col("task") != SKILLS_TASK)
            | F.isnotnull(parse_skill_reply())
        )

    def _with_fallback(self, postings: DataFrame, use_model: Column) -> DataFrame:
        has_model_skills = use_model & (F.col("skills_status") == OK)
        keyword_skills = tag_skills(posting_text(), self.rules.terms)
        response_columns = [
            f"{task}_{suffix}"
            for task in (SKILLS_TASK, ROLE_TASK)
            for suffix in ("status", "call")
        ]
        return postings.withColumns(
            {
                "skills": F.when(has_model_skills, F.col("model_skills")).otherwise(
                    keyword_skills
                ),
                "skills_source": F.when(has_model_skills, SOURCE_MODEL).otherwise(
                    SOURCE_KEYWORDS
                ),
                "role_type": F.when(use_model, F.col("model_role")),
            }
        ).drop(*response_columns, "model_skills", "model_role")


def _is_quota_exhausted() -> Column:
    return F.lit(EXHAUSTED).isin(F.col("skills_status"), F.col("role_status"))

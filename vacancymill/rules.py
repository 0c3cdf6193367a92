"""Enrichment rules: keyword terms, skill aliases and role labels."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

OTHER_ROLE = "other"
FOCUS_ROLE = "data_engineering"


class Term(NamedTuple):
    """A keyword to match in posting text."""

    text: str
    case_sensitive: bool = False


class Role(NamedTuple):
    """A role label that the model can assign to a posting."""

    label: str
    is_tech: bool


# Default keyword vocabulary. Matches are returned in this order.
_KEYWORDS = (
    "Python",
    "SQL",
    "Java",
    "Scala",
    "Go",
    "JavaScript",
    "TypeScript",
    "C++",
    "C#",
    "Rust",
    "Bash",
    "MATLAB",
    "SAS",
    "Julia",
    "VBA",
    "Perl",
    "Spark",
    "Kafka",
    "Airflow",
    "dbt",
    "Flink",
    "Hadoop",
    "Hive",
    "Prefect",
    "Luigi",
    "MLflow",
    "Dagster",
    "Fivetran",
    "Airbyte",
    "Polars",
    "DuckDB",
    "Trino",
    "Presto",
    "Delta Lake",
    "Apache Iceberg",
    "AWS",
    "GCP",
    "Azure",
    "Google Cloud",
    "S3",
    "Glue",
    "Athena",
    "EMR",
    "Lambda",
    "Azure Data Factory",
    "Azure Synapse",
    "Dataflow",
    "Pub/Sub",
    "PostgreSQL",
    "MySQL",
    "MongoDB",
    "Snowflake",
    "Redshift",
    "BigQuery",
    "Databricks",
    "Cassandra",
    "Redis",
    "Elasticsearch",
    "Oracle",
    "DynamoDB",
    "ClickHouse",
    "SQL Server",
    "Teradata",
    "Vertica",
    "MariaDB",
    "Docker",
    "Kubernetes",
    "Terraform",
    "Ansible",
    "Linux",
    "Git",
    "Jenkins",
    "GitHub Actions",
    "GitLab",
    "CI/CD",
    "Helm",
    "Tableau",
    "Power BI",
    "Looker",
    "Grafana",
    "Excel",
    "Metabase",
    "Superset",
    "Alteryx",
    "Qlik",
    "SSRS",
    "SSIS",
    "Power Query",
    "Pandas",
    "NumPy",
    "scikit-learn",
    "TensorFlow",
    "PyTorch",
    "XGBoost",
    "LightGBM",
    "Keras",
    "spaCy",
    "Hugging Face",
    "LangChain",
    "Bloomberg",
    "QuickBooks",
    "SAP",
    "Workday",
    "Salesforce",
    "Hyperion",
    "NetSuite",
)

# Keywords that are also common words are matched case-sensitively to avoid false positives.
_CASE_SENSITIVE = {"Go"}

DEFAULT_TERMS = tuple(Term(text, text in _CASE_SENSITIVE) for text in _KEYWORDS)

# Default aliases, mapping lowercase spellings to canonical skill names.
DEFAULT_ALIASES = {
    "apache airflow": "Airflow",
    "amazon web services": "AWS",
    "microsoft excel": "Excel",
    "ms excel": "Excel",
    "apache flink": "Flink",
    "google cloud platform": "GCP",
    "apache hadoop": "Hadoop",
    "apache hive": "Hive",
    "javac": "Java",
    "apache kafka": "Kafka",
    "k8s": "Kubernetes",
    "nodejs": "Node.js",
    "node js": "Node.js",
    "oracle db": "Oracle",
    "oracle database": "Oracle",
    "postgres": "PostgreSQL",
    "postgresql": "PostgreSQL",
    "powerbi": "Power BI",
    "power-bi": "Power BI",
    "reactjs": "React",
    "react.js": "React",
    "react js": "React",
    "sas viya": "SAS",
    "sas studio": "SAS",
    "sas enterprise miner": "SAS",
    "sas base": "SAS",
    "sklearn": "scikit-learn",
    "scikit learn": "scikit-learn",
    "apache spark": "Spark",
}

# Default role labels. Skill statistics are only computed for tech roles.
DEFAULT_ROLES = (
    Role("data_engineering", is_tech=True),
    Role("data_science", is_tech=True),
    Role("ml_engineering", is_tech=True),
    Role("data_analytics", is_tech=True),
    Role("software_engineering", is_tech=True),
    Role("devops", is_tech=True),
    Role("security_engineering", is_tech=True),
    Role("mobile_engineering", is_tech=True),
    Role("financial_analyst", is_tech=False),
    Role("accounting", is_tech=False),
    Role("quantitative_finance", is_tech=False),
    Role("mechanical_engineering", is_tech=False),
    Role("electrical_engineering", is_tech=False),
    Role("civil_engineering", is_tech=False),
    Role("chemical_engineering", is_tech=False),
    Role("other", is_tech=False),
)


@dataclass(frozen=True)
class Rules:
    """Enrichment rule set. ``aliases`` maps a lowercase spelling to its canonical name."""

    terms: Sequence[Term] = DEFAULT_TERMS
    aliases: Mapping[str, str] = field(default_factory=DEFAULT_ALIASES.copy)
    roles: Sequence[Role] = DEFAULT_ROLES


def group_spellings_by_skill(aliases: Mapping[str, str]) -> dict[str, list[str]]:
    """Map each lowercased canonical name to its sorted spellings, including the name itself."""
    pairs = {
        (canonical.lower(), spelling)
        for alias, canonical in aliases.items()
        for spelling in (alias, canonical.lower())
    }
    by_skill = groupby(sorted(pairs), key=itemgetter(0))
    return {skill: [spelling for _, spelling in group] for skill, group in by_skill}

"""Parses raw search responses into flattened postings and rejected records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vacancymill.functions.base import let
from vacancymill.functions.json_text import parse_json_strict, blank_string_values
from vacancymill.schemas import BRONZE, REJECTED_POSTINGS, SEARCH_PAGES

# Sort columns that order postings by arrival.
DELIVERY_ORDER = ("ingested_at", "fetch_id", "position")

# Sentinel position used when an entire page is rejected.
WHOLE_PAGE = -1

# Keys that must be present in a posting. All but the id may be null.
REQUIRED_KEYS = (
    "id",
    "title",
    "description",
    "salary_is_predicted",
    "created",
    "category.tag",
)

# The declared schema of a posting. Variants distinguish a missing key from an explicit null, and a
# number from a string.
POSTING_SCHEMA = """struct<
    id: variant, title: variant, description: variant,
    location: struct<display_name: string>, company: struct<display_name: string>,
    salary_min: variant, salary_max: variant, salary_is_predicted: variant, created: variant,
    category: struct<tag: variant>, redirect_url: string, contract_type: string>"""

# Maps each bronze column to its field path in the posting schema.
POSTING_PATHS = {
    "job_id": "id",
    "title": "title",
    "description": "description",
    "location": "location.display_name",
    "company": "company.display_name",
    "salary_min": "salary_min",
    "salary_max": "salary_max",
    "salary_is_predicted": "salary_is_predicted",
    "created": "created",
    "category": "category.tag",
    "redirect_url": "redirect_url",
    "contract_type": "contract_type",
}


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read all raw search responses landed under ``path``."""
    return spark.read.schema(SEARCH_PAGES.ddl).parquet(path, recursiveFileLookup=True)


def parse_page_results() -> Column:
    """Parse a page's ``results`` array, returning null if the page is unreadable.

    Elements are variants, so one malformed element does not invalidate the page. The parser ignores
    text after the first JSON value, so a sentinel is appended to force it to read the whole body.
    The sentinel is the body's own MD5 digest, which the body cannot contain.
    """
    sentinel = F.md5("body")
    wrapped_body = F.concat(F.lit("["), "body", F.lit(',"'), sentinel, F.lit('"]'))

    def extract_results(document: Column) -> Column:
        is_fully_parsed = F.try_variant_get(document, "$[1]", "string") == sentinel
        results = F.try_variant_get(document, "$[0].results", "array<variant>")
        is_valid_json = (
            F.get(parse_json_strict(wrapped_body, "array<string>"), 1) == sentinel
        )
        has_duplicate_keys = (
            document.isNull() & F.col("body").rlike(r"\A\s*\{") & is_valid_json
        )
        return F.when(is_fully_parsed, results).when(
            has_duplicate_keys, _parse_results_with_duplicate_keys()
        )

    return F.when(
        F.col("http_status") == 200,
        let(F.try_parse_json(wrapped_body), extract_results),
    )


def _parse_results_with_duplicate_keys() -> Column:
    """Parse each element separately, rebuilding those with duplicate keys from known fields."""

    def extract_field(element: Column, path: str) -> Column:
        outer, _, inner = path.partition(".")
        data_type = f"struct<{inner}: variant>" if inner else "variant"
        return parse_json_strict(element, f"{outer} {data_type}")[outer].alias(outer)

    def to_variant(element: Column, blanked_element: Column) -> Column:
        known_fields = [extract_field(element, path) for path in POSTING_PATHS.values()]
        rebuilt = F.to_json(F.struct(*known_fields))
        parsed = F.coalesce(
            parse_json_strict(element, "variant"), parse_json_strict(rebuilt, "variant")
        )
        return F.when(blanked_element.startswith("{"), parsed).otherwise(
            element.cast("variant")
        )

    body = F.col("body")
    elements, blanked_elements = (
        parse_json_strict(text, "results array<string>")["results"]
        for text in (body, blank_string_values(body))
    )
    return F.zip_with(elements, blanked_elements, to_variant)


def _build_field_expr(column: str, path: str) -> str:
    data_type = BRONZE.types[column]
    expr = f"try_cast(posting.{path} AS {data_type})"
    if data_type == "double":
        expr = f"if(schema_of_variant(posting.{path}) IN ('STRING', 'BOOLEAN'), NULL, {expr})"
    return f"{expr} AS {column}"


def _build_missing_keys_expr() -> str:
    key_exprs = (f"if(posting.{key} IS NULL, '{key}', '')" for key in REQUIRED_KEYS)
    return f"array_remove(array({', '.join(key_exprs)}), '')"


def parse_pages(pages_df: DataFrame) -> DataFrame:
    """Explode pages into one row per result element, plus one row per unreadable page.

    ``reason`` is null for a valid posting. Split the result with :func:`get_valid_postings` and
    :func:`get_rejected_postings`. Each body is parsed once, and no shuffle is needed.
    """
    # With a non-outer explode, Spark would infer a filter that parses every body two more times.
    exploded_df = (
        pages_df.withColumn("results", parse_page_results())
        .selectExpr(
            "fetch_id",
            "fetched_at",
            "country",
            "http_status",
            "results IS NULL AS unreadable",
            "if(results IS NULL, body, NULL) AS body",
            "coalesce(results, array(NULL)) AS results",
        )
        .selectExpr(
            "* EXCEPT (results)", "posexplode_outer(results) AS (position, element)"
        )
        .where("position IS NOT NULL")
        .withColumn("posting", F.col("element").try_cast(POSTING_SCHEMA))
    )
    flattened_df = exploded_df.selectExpr(
        "* EXCEPT (position)",
        f"if(unreadable, {WHOLE_PAGE}, position) AS position",
        f"if(unreadable, array(), {_build_missing_keys_expr()}) AS missing",
        *(_build_field_expr(column, path) for column, path in POSTING_PATHS.items()),
    )
    reason = F.expr("""CASE WHEN http_status IS DISTINCT FROM 200 THEN 'bad_status'
                WHEN unreadable THEN 'bad_body'
                WHEN array_size(missing) > 0 THEN 'missing_fields'
                WHEN job_id IS NULL THEN 'null_id' END""")
    raw_payload = F.when(
        F.isnotnull("reason"), F.coalesce("body", F.to_json("element"))
    )
    return (
        flattened_df.withColumn("reason", reason)
        .withColumn("raw", raw_payload)
        .drop("http_status", "unreadable", "body", "element", "posting")
    )


def get_valid_postings(parsed_df: DataFrame) -> DataFrame:
    """Return valid rows from :func:`parse_pages` with fetch id, position and the bronze columns."""
    valid_df = parsed_df.where("reason IS NULL").withColumnRenamed(
        "fetched_at", "ingested_at"
    )
    return valid_df.selectExpr("fetch_id", "position", *BRONZE.columns)


def get_rejected_postings(parsed_df: DataFrame) -> DataFrame:
    """Return rejected rows from :func:`parse_pages` with the rejection reason and raw payload."""
    return parsed_df.where("reason IS NOT NULL").selectExpr(*REJECTED_POSTINGS.columns)
